WITH $landed, $assessed
SELECT bronze_id,
       CASE WHEN ingested_at < TIMESTAMPTZ '2020-10-01 00:00:00+00' THEN 1
            WHEN ingested_at < TIMESTAMPTZ '2022-10-01 00:00:00+00' THEN 2 ELSE 3 END AS run_no,
       $clean_content
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY content ORDER BY run_no, bronze_id) = 1
