-- The rows of "landed" with their cells stripped and their two years and three counts read as numbers.
stripped AS (
    SELECT *,
           regexp_replace(region, $padding, '', 'g') AS region_text,
           regexp_replace(school_type, $padding, '', 'g') AS type_text,
           regexp_replace(grade_level, $padding, '', 'g') AS grade_text,
           [nullif(regexp_extract(regexp_replace(cell, $padding, '', 'g'),
                                  '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z'), '')
            FOR cell IN [ay_start, ay_end, male_enrollment, female_enrollment, total_enrollment]] AS digits
    FROM landed
),
parsed AS (
    SELECT *,
           [if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN digits] AS numbers,
           try_cast(trunc(numbers[1]) AS INTEGER) AS start_year,
           try_cast(trunc(numbers[2]) AS INTEGER) AS end_year,
           try_cast(trunc(numbers[3]) AS BIGINT) AS given_male,
           try_cast(trunc(numbers[4]) AS BIGINT) AS given_female,
           try_cast(trunc(numbers[5]) AS BIGINT) AS given_total,
           coalesce(given_male, given_total - given_female) AS male,
           coalesce(given_female, given_total - given_male) AS female,
           coalesce(given_total, given_male + given_female) AS total
    FROM stripped
)
