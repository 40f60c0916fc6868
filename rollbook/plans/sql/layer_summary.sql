WITH $grades, silver AS ($transform_silver),
counts AS (
    SELECT (SELECT count(*) FROM enrollment_raw) AS bronze_rows,
           (SELECT count(*) FROM silver) AS silver_rows,
           (SELECT count(*) FROM silver JOIN grades USING (grade_level)) AS fact_rows,
           count(*) FILTER (action IN ('FIXED', 'IMPUTED', 'RECALCULATED')) AS fix_entries,
           count(*) FILTER (action = 'REJECTED') AS rejected_rows
    FROM ($silver_quality_log)
)
SELECT *, 100 * silver_rows / nullif(bronze_rows, 0) AS pass_rate_pct FROM counts
