WITH $landed, $assessed,
candidates AS (
    SELECT school_id, ay_start, grade_level, male_enrollment, female_enrollment, total_enrollment,
           processed_at AS as_of, false AS is_new, silver_id AS id
    FROM enrollment_history
    UNION ALL
    SELECT school_id, ay_start, grade_level, male_enrollment, female_enrollment, total_enrollment,
           ingested_at, true, bronze_id
    FROM silver
)
SELECT * EXCLUDE (is_new, id),
       CASE WHEN bool_and(is_new) OVER same_key THEN 'inserted' WHEN is_new THEN 'updated'
            WHEN bool_or(is_new) OVER same_key THEN 'stale' ELSE 'untouched' END AS outcome
FROM candidates
WHERE school_id IS NOT NULL
WINDOW same_key AS (PARTITION BY school_id, ay_start, grade_level)
QUALIFY row_number() OVER (same_key ORDER BY as_of DESC, is_new DESC, id DESC) = 1
