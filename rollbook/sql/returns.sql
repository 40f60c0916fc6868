-- The latest Silver row of each school, year and known grade.
$grades,
returns AS (
    SELECT *
    FROM enrollment_history JOIN grades USING (grade_level)
    WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY school_id, ay_start, grade_level ORDER BY processed_at DESC, silver_id DESC) = 1
)
