WITH loads AS (
    SELECT region_clean AS region_name,
           CASE WHEN processed_at < TIMESTAMPTZ '2020-01-01 00:00:00+00' THEN 1
                WHEN processed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 2 ELSE 3 END AS load_no
    FROM enrollment_history
)
SELECT (row_number() OVER (ORDER BY min(load_no), region_name))::INTEGER AS region_id, region_name,
       coalesce(min(island_group), 'Unknown') AS island_group, min(load_no) AS first_load, max(load_no) AS last_load
FROM loads LEFT JOIN region_islands USING (region_name)
GROUP BY region_name
