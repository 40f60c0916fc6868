WITH $facts
SELECT region_name,
       (sum(total_enrollment) FILTER (ay_start = 2019))::BIGINT AS enroll_2019,
       (sum(total_enrollment) FILTER (ay_start = 2020))::BIGINT AS enroll_2020,
       round(10000 * (enroll_2020 - enroll_2019) / nullif(enroll_2019, 0)) / 100 + 0 AS pct_change
FROM facts
GROUP BY region_name
