WITH $landed
SELECT * EXCLUDE (content), count(*) OVER (PARTITION BY content) - 1 AS copies_dropped
FROM landed
QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY content)
