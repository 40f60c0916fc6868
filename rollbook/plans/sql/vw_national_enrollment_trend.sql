WITH $facts
SELECT sy, ay_start, is_pandemic_year, sum(total_enrollment)::BIGINT AS total_learners,
       sum(male_enrollment)::BIGINT AS total_male, sum(female_enrollment)::BIGINT AS total_female,
       round(10000 * total_female / nullif(total_male, 0)) / 10000 AS national_gpi
FROM facts
GROUP BY sy, ay_start, is_pandemic_year
