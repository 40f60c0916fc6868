SELECT (row_number() OVER (ORDER BY pct_change NULLS FIRST, region_name))::INTEGER AS position, *
FROM ($vw_covid_impact)
QUALIFY position <= 5
