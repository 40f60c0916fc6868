WITH $returns
SELECT entering.region_clean AS region_name, entering.ay_start AS entry_year, count(*) AS schools,
       sum(entering.total_enrollment)::BIGINT AS entrants, sum(leaving.total_enrollment)::BIGINT AS survivors,
       100 * survivors / nullif(entrants, 0) AS survival_pct,
       100 * sum(leaving.male_enrollment) / nullif(sum(entering.male_enrollment), 0) AS male_survival_pct,
       100 * sum(leaving.female_enrollment) / nullif(sum(entering.female_enrollment), 0) AS female_survival_pct
FROM returns AS entering
JOIN returns AS leaving ON leaving.school_id = entering.school_id AND leaving.ay_start = entering.ay_start::BIGINT + 3
WHERE entering.grade_order = 7 AND leaving.grade_order = 10
GROUP BY entering.region_clean, entering.ay_start
