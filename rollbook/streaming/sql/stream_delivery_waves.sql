WITH $spelled,
spaced AS (
    SELECT *, epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER (PARTITION BY region_name ORDER BY ingested_at)
                  > 336 * 3600e6 AS opens_wave
    FROM spelled
    WHERE region_name IS NOT NULL
),
waves AS (
    SELECT *, count(*) FILTER (opens_wave) OVER (PARTITION BY region_name ORDER BY ingested_at) AS wave FROM spaced
)
SELECT region_name, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count
FROM waves
GROUP BY region_name, wave
