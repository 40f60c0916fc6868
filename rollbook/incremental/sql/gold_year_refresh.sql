WITH $facts
SELECT ay_start, region_name, school_type, grade_name, count(*) AS fact_rows,
       count(*) FILTER (processed_at >= TIMESTAMPTZ '2023-08-01 00:00:00+00') AS late_rows,
       sum(total_enrollment)::BIGINT AS total_learners, sum(male_enrollment)::BIGINT AS male_learners,
       sum(female_enrollment)::BIGINT AS female_learners,
       max(late_rows) OVER (PARTITION BY ay_start) > 0 AS year_rewritten
FROM facts
GROUP BY ay_start, region_name, school_type, grade_name
