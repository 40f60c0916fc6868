WITH $facts
SELECT row_number() OVER (ORDER BY silver_id) AS fact_id, region_id,
       list_position(['Public', 'Private', 'SUCs/LUCs'], school_type) AS school_type_id,
       grade_order + 1 AS grade_id, year_id, male_enrollment, female_enrollment, total_enrollment,
       if(male_enrollment > 0, round_even(10000 * female_enrollment / male_enrollment, 0) / 10000, NULL)
           AS gender_parity_index
FROM facts
JOIN ($dim_region) USING (region_name)
JOIN ($dim_academic_year) USING (sy, ay_start, ay_end)
