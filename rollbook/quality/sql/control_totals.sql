WITH $landed, $parsed
SELECT source_file, count(*) AS row_count, coalesce(sum(given_total), 0)::BIGINT AS learners,
       count(*) - count(given_total) AS unreadable_totals
FROM parsed
GROUP BY source_file
