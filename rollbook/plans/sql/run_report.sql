WITH enrollment_history AS MATERIALIZED ($transform_silver),
regions AS ($kpi_regional_extremes),
survival AS ($kpi_survival_extremes),
lines AS (
    SELECT 'layer_summary' AS section, unnest(range(1, 7)) AS position,
           unnest(['bronze_rows', 'silver_rows', 'fact_rows', 'fix_entries', 'rejected_rows', 'pass_rate_pct']) AS item,
           unnest([bronze_rows, silver_rows, fact_rows, fix_entries, rejected_rows, pass_rate_pct]) AS value
    FROM ($layer_summary)
    UNION ALL
    SELECT 'kpi_national_trend', position, sy, replace(total_learners, ',', '')::DOUBLE FROM ($kpi_national_trend)
    UNION ALL
    SELECT 'kpi_regional_extremes', row_number() OVER (ORDER BY side <> 'top', position), region_name, total_learners
    FROM regions
    UNION ALL
    SELECT 'kpi_jhs_parity', position, grade_name, gpi FROM ($kpi_jhs_parity)
    UNION ALL
    SELECT 'kpi_jhs_average_gpi', 1, 'avg_gpi', avg_gpi FROM ($kpi_jhs_average_gpi)
    UNION ALL
    SELECT 'kpi_survival_extremes', row_number() OVER (ORDER BY side <> 'lowest', position), region_name,
           jhs_survival_rate_pct
    FROM survival
    UNION ALL
    SELECT 'kpi_survival_summary', unnest([1, 2]), unnest(['national_surv', 'gap']), unnest([national_surv, gap])
    FROM ($kpi_survival_summary)
    UNION ALL
    SELECT 'kpi_covid_drops', position, region_name, pct_change FROM ($kpi_covid_drops)
    UNION ALL
    SELECT 'kpi_level_share', position, education_level, pct_of_year FROM ($kpi_level_share)
)
SELECT section, position::INTEGER AS position, item, value::DOUBLE AS value FROM lines
