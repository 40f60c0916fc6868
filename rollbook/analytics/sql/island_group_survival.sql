WITH regions AS (
    SELECT ay_start, coalesce(island_group, 'Unknown') AS island_group,
           grade7_enrollment AS entering, grade10_enrollment AS leaving, 100 * leaving / nullif(entering, 0) AS rate
    FROM ($vw_dropout_proxy) LEFT JOIN region_islands USING (region_name)
)
SELECT ay_start, island_group, count(*) AS regions,
       sum(entering)::BIGINT AS grade7_enrollment, sum(leaving)::BIGINT AS grade10_enrollment,
       100 * sum(leaving) / nullif(sum(entering), 0) AS survival_pct, min(rate) AS lowest_pct, max(rate) AS highest_pct
FROM regions
GROUP BY ay_start, island_group
