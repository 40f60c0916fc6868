WITH $landed, $assessed
SELECT silver_id, bronze_id, $clean_content FROM silver
