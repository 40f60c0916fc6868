WITH $spelled
SELECT spelling, region_name AS region_clean,
       CASE WHEN spelling = '' THEN 'NULL_REGION' WHEN region_name IS NULL THEN 'UNKNOWN_REGION'
            WHEN region_name = spelling THEN 'UNCHANGED' ELSE 'REGION_STANDARDIZED' END AS status,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM spelled
GROUP BY spelling, region_name
