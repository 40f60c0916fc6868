WITH $landed, $assessed
SELECT coalesce(type_text, '') AS spelling, school_type_clean,
       CASE WHEN school_type_clean IS NULL THEN 'UNKNOWN_SCHOOL_TYPE'
            WHEN school_type_clean = type_text THEN 'UNCHANGED' ELSE 'SCHOOL_TYPE_FIXED' END AS status,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM assessed
GROUP BY ALL
