-- The thirteen known grades.
grades AS (
    SELECT range::INTEGER AS grade_order,
           if(range = 0, 'Kindergarten', 'Grade ' || range) AS grade_level,
           CASE WHEN range <= 6 THEN 'Elementary' WHEN range <= 10 THEN 'Junior High School'
                ELSE 'Senior High School' END AS education_level
    FROM range(13)
)
