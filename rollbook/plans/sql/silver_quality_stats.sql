WITH $landed, $assessed,
reached AS (SELECT *, copy_no = 1 AND start_year IS NOT NULL AND end_year IS NOT NULL AS dated FROM assessed)
SELECT count(*) FILTER (copy_no > 1) AS duplicates_dropped,
       count(*) FILTER (dated AND sy IS NULL) AS null_sy_imputed,
       count(*) FILTER (dated AND region_text <> region_clean) AS region_standardized,
       count(*) FILTER (dated AND region_clean IS NOT NULL AND type_text IN ('public', 'private', 'sucs/lucs'))
           AS school_type_fixed,
       count(*) FILTER (copy_no = 1 AND recalculated) AS total_recalculated,
       count(*) FILTER (copy_no = 1 AND issue_type IS NOT NULL) AS rows_rejected,
       count(*) FILTER (copy_no = 1 AND issue_type IS NULL) AS rows_clean,
       coalesce(100 * rows_clean / nullif(count(*), 0), 0) AS pass_rate_pct
FROM reached
