WITH $spelled
SELECT make_timestamp(epoch_us(ingested_at))::DATE AS ingest_day, count(*) AS row_count,
       count(*) - count(total_enrollment) AS null_total, count(*) - count(region_name) AS unresolved_region,
       count(*) - count(total_enrollment || region_name) AS flagged_rows, 20 * flagged_rows > row_count AS alert
FROM spelled
GROUP BY ingest_day
