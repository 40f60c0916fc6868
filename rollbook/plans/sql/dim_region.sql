SELECT (row_number() OVER (ORDER BY region_name))::INTEGER AS region_id, region_name,
       coalesce(island_group, 'Unknown') AS island_group
FROM (SELECT DISTINCT region_clean AS region_name FROM enrollment_history)
LEFT JOIN region_islands USING (region_name)
