WITH $located_facts
SELECT ay_start, ['region', 'island', 'nation'][1 + grouping(island_group) + grouping(region_name)] AS scope,
       island_group, region_name, education_level,
       sum(total_enrollment)::BIGINT AS total_learners, count(DISTINCT school_id) AS schools,
       sum(female_enrollment) / nullif(sum(male_enrollment), 0) AS gpi
FROM located_facts
GROUP BY ay_start, ROLLUP (island_group, region_name), ROLLUP (education_level)
