WITH $spelled
SELECT spelling, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS unknown_rows
FROM spelled
WHERE spelling <> '' AND region_name IS NULL
GROUP BY spelling
QUALIFY 100 * estimated_rows >= unknown_rows
