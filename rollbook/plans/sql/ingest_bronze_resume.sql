WITH files AS (
    SELECT source_file, rows_ingested, if(delivered_at < TIMESTAMPTZ '2021-08-01 00:00:00+00', 1, 2) AS load_no
    FROM ($ingestion_log) JOIN enrollment_files ON file_name = source_file
),
placed AS (
    SELECT *, if(rows_ingested > 0, sum(rows_ingested) OVER (ORDER BY load_no, source_file), NULL)::BIGINT AS last_id
    FROM files
)
SELECT source_file, load_no, rows_ingested AS rows_stored, rows_ingested AS rows_logged, 1::BIGINT AS log_entries,
       last_id - rows_ingested + 1 AS first_bronze_id, last_id AS last_bronze_id
FROM placed
