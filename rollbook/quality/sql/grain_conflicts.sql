SELECT school_id, ay_start, grade_level, count(*) AS row_count,
       count(DISTINCT [male_enrollment, female_enrollment, total_enrollment]) AS distinct_counts,
       sum(total_enrollment)::BIGINT AS summed_total,
       last(silver_id ORDER BY processed_at, silver_id) AS latest_silver_id,
       last(total_enrollment ORDER BY processed_at, silver_id) AS latest_total,
       summed_total - latest_total AS overcount
FROM enrollment_history
WHERE school_id IS NOT NULL
GROUP BY school_id, ay_start, grade_level
HAVING count(*) > 1
