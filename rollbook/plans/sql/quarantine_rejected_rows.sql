WITH $landed, $assessed
SELECT bronze_id, source_file, issue_type, original_value FROM assessed WHERE copy_no = 1 AND issue_type IS NOT NULL
