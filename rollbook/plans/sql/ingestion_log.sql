WITH $records
SELECT row_number() OVER (ORDER BY file_name) AS log_id, file_name AS source_file,
       coalesce(max(row_no), 0) AS rows_ingested, 'SUCCESS' AS status
FROM enrollment_files LEFT JOIN records USING (file_name)
WHERE suffix(file_name, '.csv')
GROUP BY file_name
