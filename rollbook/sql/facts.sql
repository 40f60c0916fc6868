-- The Silver rows that reach the fact table, under the greatest label of their two years.
$grades,
facts AS (
    SELECT *, region_clean AS region_name, grade_level AS grade_name, school_type_clean AS school_type,
           if(school_type_clean = 'Private', 'Private', 'Government') AS sector,
           (ay_start IN (2020, 2021))::INTEGER AS is_pandemic_year
    FROM (SELECT * REPLACE (max(sy) OVER (PARTITION BY ay_start, ay_end) AS sy) FROM enrollment_history)
    JOIN grades USING (grade_level)
    WHERE school_type_clean IN ('Public', 'Private', 'SUCs/LUCs')
)
