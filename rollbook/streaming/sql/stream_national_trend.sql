WITH $grades
SELECT ay_start, count(*) AS fact_rows, sum(total_enrollment)::BIGINT AS total_learners,
       sum(male_enrollment)::BIGINT AS total_male, sum(female_enrollment)::BIGINT AS total_female,
       round(10000 * total_female / nullif(total_male, 0)) / 10000 AS national_gpi
FROM ($transform_silver) JOIN grades USING (grade_level)
GROUP BY ay_start
