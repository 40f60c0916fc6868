WITH $located_facts
SELECT row_number() OVER (ORDER BY silver_id) AS fact_id, sy, ay_start, is_pandemic_year, region_name, island_group,
       school_type, sector, grade_name, education_level, male_enrollment, female_enrollment, total_enrollment
FROM located_facts
