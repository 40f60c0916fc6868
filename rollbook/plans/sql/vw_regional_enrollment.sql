WITH $located_facts
SELECT sy, region_name, island_group, sum(total_enrollment)::BIGINT AS total_learners,
       sum(male_enrollment)::BIGINT AS male_learners, sum(female_enrollment)::BIGINT AS female_learners,
       round(10000 * female_learners / nullif(male_learners, 0)) / 10000 AS regional_gpi
FROM located_facts
GROUP BY sy, region_name, island_group
