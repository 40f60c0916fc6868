WITH $loaded
SELECT * EXCLUDE (bronze_id, content) FROM landed
