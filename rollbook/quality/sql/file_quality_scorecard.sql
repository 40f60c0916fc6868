WITH $landed, $assessed,
weighed AS (SELECT *, count(*) OVER (PARTITION BY source_file, issue_type, copy_no = 1) AS alike FROM assessed)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (copy_no > 1) AS duplicates_dropped,
       count(issue_type) FILTER (copy_no = 1) AS rows_rejected,
       count(*) FILTER (copy_no = 1 AND issue_type IS NULL) AS rows_clean,
       count(*) FILTER (copy_no = 1 AND recalculated) AS totals_recalculated,
       100 * rows_clean / row_count AS pass_rate_pct,
       first(issue_type ORDER BY alike DESC, issue_type) FILTER (copy_no = 1 AND issue_type IS NOT NULL) AS top_issue
FROM weighed
GROUP BY source_file
