WITH $facts,
sums AS (SELECT ay_start, region_name, grade_name, sum(total_enrollment)::BIGINT AS learners FROM facts GROUP BY ALL)
SELECT ay_start, region_name, entering.learners AS grade7_enrollment, leaving.learners AS grade10_enrollment,
       round(10000 * leaving.learners / nullif(entering.learners, 0)) / 100 AS jhs_survival_rate_pct
FROM sums AS entering JOIN sums AS leaving USING (ay_start, region_name)
WHERE entering.grade_name = 'Grade 7' AND leaving.grade_name = 'Grade 10'
