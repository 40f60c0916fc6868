WITH $facts,
years AS (SELECT region_name, ay_start, sum(total_enrollment)::BIGINT AS total_learners FROM facts GROUP BY ALL)
SELECT this.*,
       100 * (this.total_learners - previous.total_learners) / nullif(previous.total_learners, 0) AS yoy_pct,
       100 * this.total_learners / nullif(base.total_learners, 0) AS pct_of_2019,
       min(this.ay_start) FILTER (this.ay_start BETWEEN 2021 AND 2023 AND this.total_learners >= base.total_learners)
           OVER (PARTITION BY this.region_name) AS recovery_year
FROM years AS this
LEFT JOIN years AS previous ON previous.region_name = this.region_name AND previous.ay_start = this.ay_start::BIGINT - 1
LEFT JOIN years AS base ON base.region_name = this.region_name AND base.ay_start = 2019
