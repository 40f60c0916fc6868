WITH states AS (
    SELECT *, to_json([school_name, region_name, school_type, setting, successor_id::VARCHAR]) AS state
    FROM school_register
    QUALIFY row_number() OVER (PARTITION BY school_id, changed_at ORDER BY entry_id DESC) = 1
),
openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY school_id ORDER BY changed_at)
)
SELECT school_id, (row_number() OVER school)::INTEGER AS version_no,
       school_name, region_name, school_type, setting, successor_id,
       changed_at AS valid_from, lead(changed_at) OVER school AS valid_to
FROM openings
WINDOW school AS (PARTITION BY school_id ORDER BY changed_at)
