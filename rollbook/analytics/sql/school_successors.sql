WITH RECURSIVE $schools,
walks AS (
    SELECT school_id, school_id AS here, [school_id] AS path FROM schools
    UNION ALL
    SELECT walks.school_id, successor_id, list_append(path, successor_id)
    FROM walks JOIN schools ON schools.school_id = here
    WHERE NOT list_contains(path, successor_id)
),
ends AS (
    SELECT walks.school_id, here, (len(path) - 1)::INTEGER AS hops, last.school_id IS NOT NULL AS registered
    FROM walks LEFT JOIN schools AS last ON last.school_id = here
    WHERE last.successor_id IS NULL
)
SELECT school_id, here AS final_school_id, hops,
       CASE WHEN hops IS NULL THEN 'CYCLE' WHEN hops = 0 THEN 'ACTIVE' WHEN registered THEN 'MERGED'
            ELSE 'DANGLING' END AS status
FROM schools LEFT JOIN ends USING (school_id)
