WITH $grades
SELECT school_type_clean, grade_level,
       CASE WHEN grade_order IS NOT NULL THEN 'school_type'
            WHEN school_type_clean IN ('Public', 'Private', 'SUCs/LUCs') THEN 'grade_level'
            ELSE 'both' END AS missing_dimension,
       count(*) AS row_count, sum(total_enrollment)::BIGINT AS learners, min(silver_id) AS first_silver_id
FROM enrollment_history LEFT JOIN grades USING (grade_level)
WHERE grade_order IS NULL OR school_type_clean NOT IN ('Public', 'Private', 'SUCs/LUCs')
GROUP BY ALL
