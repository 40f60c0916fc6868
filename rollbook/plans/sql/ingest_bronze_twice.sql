WITH $loaded, $assessed
SELECT range::INTEGER AS run_no,
       range * (SELECT count(*) FROM landed) AS bronze_rows,
       nullif(range * (SELECT count(*) FROM landed), 0) AS max_bronze_id,
       range * (SELECT count(*) FROM enrollment_files WHERE suffix(file_name, '.csv')) AS log_entries,
       (SELECT count(DISTINCT content) FROM landed) AS distinct_hashes,
       (SELECT count(*) FROM silver) AS silver_rows,
       100 * (SELECT count(*) FROM silver) / nullif(range * (SELECT count(*) FROM landed), 0) AS pass_rate_pct
FROM range(1, 3)
