SELECT school_id, ay_start, grade_level, silver_id, male_enrollment, female_enrollment, total_enrollment,
       row_number() OVER in_order AS versions, total_enrollment - first(total_enrollment) OVER in_order AS net_revision
FROM enrollment_history
WHERE school_id IS NOT NULL
WINDOW in_order AS (PARTITION BY school_id, ay_start, grade_level ORDER BY processed_at, silver_id)
QUALIFY lead(silver_id) OVER in_order IS NULL
