WITH $landed, $parsed
SELECT bronze_id, sy, start_year AS ay_start, end_year AS ay_end, region, school_type, grade_level,
       numbers[3] AS male_enrollment, numbers[4] AS female_enrollment, numbers[5] AS total_enrollment
FROM parsed
