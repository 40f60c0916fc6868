SELECT region_name, island_group, total_learners, regional_gpi, jhs_survival_rate_pct, pct_change,
       (rank() OVER (ORDER BY total_learners DESC))::INTEGER AS size_rank
FROM ($vw_regional_enrollment)
LEFT JOIN (SELECT * FROM ($vw_dropout_proxy) WHERE ay_start = 2023) USING (region_name)
LEFT JOIN ($vw_covid_impact) USING (region_name)
WHERE sy = '2023-2024'
