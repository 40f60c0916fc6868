WITH $facts,
shares AS (
    SELECT region_name, ay_start, sector, sum(total_enrollment)::BIGINT AS total_learners,
           round(10000 * total_learners / nullif(sum(total_learners) OVER (PARTITION BY region_name, ay_start), 0))
               / 100 AS share_pct
    FROM facts
    GROUP BY region_name, ay_start, sector
)
SELECT this.*, previous.share_pct AS previous_share_pct
FROM shares AS this
LEFT JOIN shares AS previous
       ON previous.region_name = this.region_name AND previous.sector = this.sector
      AND previous.ay_start = this.ay_start::BIGINT - 1
