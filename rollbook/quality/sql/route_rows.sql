WITH $grades, $landed, $assessed
SELECT bronze_id, source_file,
       CASE WHEN copy_no > 1 THEN 'DROPPED_COPY' WHEN issue_type IS NOT NULL THEN 'QUARANTINE'
            WHEN grade_text IN (SELECT grade_level FROM grades) THEN 'FACT' ELSE 'SILVER_ONLY' END AS route,
       if(copy_no > 1, min(bronze_id) OVER (PARTITION BY content), NULL) AS copy_of,
       if(copy_no = 1, issue_type, NULL) AS issue_type
FROM assessed
