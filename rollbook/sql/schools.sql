-- The latest register entry of each school.
schools AS (
    SELECT * FROM school_register
    QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY changed_at DESC, entry_id DESC) = 1
)
