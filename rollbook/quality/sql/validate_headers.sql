WITH $records,
compared AS (
    SELECT file_name, if(suffix(file_name, '.csv'), names, NULL) AS found,
           ['sy', 'ay_start', 'ay_end', 'region', 'school_type', 'grade_level',
            'male_enrollment', 'female_enrollment', 'total_enrollment'] AS expected
    FROM enrollment_files LEFT JOIN headers USING (file_name)
),
differences AS (
    SELECT *,
           [name FOR name IN list_sort(expected) IF NOT list_contains(found, name)] AS missing,
           [name FOR name IN list_sort(list_distinct(found))
            IF name <> '' AND NOT list_contains(expected, name)] AS extra,
           [list_position(found, name) FOR name IN expected IF list_contains(found, name)] AS places
    FROM compared
)
SELECT file_name,
       CASE WHEN NOT suffix(file_name, '.csv') THEN 'IGNORED' WHEN found IS NULL THEN 'EMPTY'
            WHEN len(missing) > 0 THEN 'INCOMPLETE' ELSE 'OK' END AS status,
       if(found IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_columns,
       if(found IS NULL, NULL, coalesce(array_to_string(extra, ','), '')) AS extra_columns,
       if(found IS NULL, NULL, places <> list_sort(places)) AS reordered
FROM differences
