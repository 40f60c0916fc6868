WITH $landed, $parsed
SELECT coalesce(start_year::VARCHAR, 'unknown') AS year_folder, school_id,
       nullif(COLUMNS(['sy', 'ay_start', 'ay_end', 'region', 'school_type', 'grade_level',
                       'male_enrollment', 'female_enrollment', 'total_enrollment']), '')
FROM parsed
