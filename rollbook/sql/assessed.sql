-- Every row of "landed" with its verdict; copy_no is 1 for the first of its copies.
$parsed,
assessed AS (
    SELECT parsed.*,
           row_number() OVER (PARTITION BY content ORDER BY bronze_id) AS copy_no,
           region_name AS region_clean,
           CASE WHEN type_text IN ('Public', 'public') THEN 'Public'
                WHEN type_text IN ('Private', 'private') THEN 'Private'
                WHEN type_text IN ('SUCs/LUCs', 'sucs/lucs') THEN 'SUCs/LUCs'
           END AS school_type_clean,
           CASE WHEN start_year IS NULL OR end_year IS NULL THEN ['MISSING_YEAR', coalesce(sy, 'None')]
                WHEN coalesce(region_text, '') = '' THEN ['NULL_REGION']
                WHEN region_clean IS NULL THEN ['UNKNOWN_REGION', region_text]
                WHEN school_type_clean IS NULL THEN ['UNKNOWN_SCHOOL_TYPE', type_text]
                WHEN coalesce(grade_text, '') = '' THEN ['NULL_GRADE']
                WHEN male IS NULL OR female IS NULL THEN ['NULL_ENROLLMENT']
                WHEN least(male, female, total) < 0 THEN ['NEGATIVE_ENROLLMENT', total::VARCHAR]
           END AS rejection,
           rejection[1] AS issue_type,
           rejection[2] AS original_value,
           rejection IS NULL AND abs(male + female - total) > 5 AS recalculated
    FROM parsed LEFT JOIN region_aliases ON spelling = nullif(region_text, '')
),
cleaned AS (
    SELECT * REPLACE (
               coalesce(sy, start_year || '-' || end_year) AS sy, start_year AS ay_start, end_year AS ay_end,
               grade_text AS grade_level, male AS male_enrollment, female AS female_enrollment,
               if(recalculated, male + female, total) AS total_enrollment),
           recalculated::INTEGER AS total_recalculated
    FROM assessed
    WHERE issue_type IS NULL
),
silver AS (SELECT row_number() OVER (ORDER BY bronze_id) AS silver_id, * FROM cleaned WHERE copy_no = 1)
