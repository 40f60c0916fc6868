WITH $landed, $parsed
SELECT bronze_id, coalesce(sy, start_year || '-' || end_year) AS sy, start_year AS ay_start, end_year AS ay_end,
       CASE WHEN start_year IS NULL OR end_year IS NULL THEN 'MISSING_YEAR'
            WHEN parsed.sy IS NULL THEN 'NULL_SY_IMPUTED' ELSE 'OK' END AS outcome
FROM parsed
