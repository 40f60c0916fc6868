WITH $landed,
traced AS (
    SELECT source_file, count(*) OVER (PARTITION BY source_file) AS file_rows,
           first(source_file) OVER copies AS first_file, row_number() OVER copies AS copy_no
    FROM landed
    WINDOW copies AS (PARTITION BY content ORDER BY bronze_id)
)
SELECT source_file, first_file, count(*) AS repeated_rows, file_rows, 100 * count(*) / file_rows AS pct_of_file
FROM traced
WHERE copy_no > 1
GROUP BY source_file, first_file, file_rows
