-- The records of the CSV files as landed rows, with the content in which copies agree.
$records,
named AS (
    SELECT file_name AS source_file, row_no, names, list_sort(list_distinct(names)) AS layout,
           [if(cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, cell)
            FOR cell IN cells] AS texts
    FROM records JOIN headers USING (file_name)
    WHERE row_no > 0 AND suffix(file_name, '.csv')
),
landed AS (
    SELECT row_number() OVER (ORDER BY source_file, row_no) AS bronze_id, source_file, row_no,
           to_json(layout) || to_json([texts[list_position(names, name)] FOR name IN layout]) AS content,
           texts[list_position(names, 'sy')] AS sy,
           texts[list_position(names, 'ay_start')] AS ay_start,
           texts[list_position(names, 'ay_end')] AS ay_end,
           texts[list_position(names, 'region')] AS region,
           texts[list_position(names, 'school_type')] AS school_type,
           texts[list_position(names, 'grade_level')] AS grade_level,
           texts[list_position(names, 'male_enrollment')] AS male_enrollment,
           texts[list_position(names, 'female_enrollment')] AS female_enrollment,
           texts[list_position(names, 'total_enrollment')] AS total_enrollment
    FROM named
)
