WITH $facts
SELECT sy, education_level, sum(total_enrollment)::BIGINT AS total_learners,
       sum(male_enrollment)::BIGINT AS male_learners, sum(female_enrollment)::BIGINT AS female_learners,
       round(10000 * total_learners / nullif(sum(total_learners) OVER (PARTITION BY sy), 0)) / 100 AS pct_of_year
FROM facts
GROUP BY sy, education_level
