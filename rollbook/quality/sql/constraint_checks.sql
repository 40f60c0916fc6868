WITH $grades,
checks (table_name, column_name, kind, rows_checked, violations) AS (
    SELECT 'enrollment_raw', column_name, 'not_null', (SELECT count(*) FROM enrollment_raw), null_rows
    FROM ($column_profile)
    UNION ALL
    SELECT 'enrollment_raw', 'bronze_id', 'primary_key', count(*), count(*) - count(DISTINCT bronze_id)
    FROM enrollment_raw
    UNION ALL
    SELECT 'enrollment_history', 'silver_id', 'primary_key', count(*), count(*) - count(DISTINCT silver_id)
    FROM enrollment_history
    UNION ALL
    SELECT 'school_register', 'entry_id', 'primary_key', count(*), count(*) - count(DISTINCT entry_id)
    FROM school_register
    UNION ALL
    SELECT 'enrollment_history', unnest(['region_clean', 'school_id', 'school_type_clean', 'grade_level']),
           'foreign_key', count(*),
           unnest([count(*) FILTER (region_clean NOT IN (SELECT region_name FROM region_islands)),
                   count(school_id) FILTER (school_id NOT IN (SELECT school_id FROM school_register)),
                   count(*) FILTER (school_type_clean NOT IN ('Public', 'Private', 'SUCs/LUCs')),
                   count(*) FILTER (grade_level NOT IN (SELECT grade_level FROM grades))])
    FROM enrollment_history
)
SELECT * FROM checks
