WITH $facts
SELECT grade_name, education_level, grade_order, sy,
       sum(male_enrollment)::BIGINT AS male_learners, sum(female_enrollment)::BIGINT AS female_learners,
       round(10000 * female_learners / nullif(male_learners, 0)) / 10000 AS gpi,
       CASE WHEN female_learners / nullif(male_learners, 0) < 0.97 THEN 'Male-dominant gap'
            WHEN female_learners / nullif(male_learners, 0) > 1.03 THEN 'Female-dominant gap'
            ELSE 'At parity'
       END AS parity_status
FROM facts
GROUP BY grade_name, education_level, grade_order, sy
