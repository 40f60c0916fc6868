-- The facts with their island group.
$facts,
located_facts AS (
    SELECT facts.*, coalesce(island_group, 'Unknown') AS island_group
    FROM facts LEFT JOIN region_islands USING (region_name)
)
