WITH ranked AS (
    SELECT row_number() OVER (ORDER BY jhs_survival_rate_pct NULLS FIRST, region_name) AS place,
           greatest(count(*) OVER () - 3, 0) AS skipped, * EXCLUDE (ay_start)
    FROM ($vw_dropout_proxy)
    WHERE ay_start = 2023
)
SELECT 'lowest' AS side, place::INTEGER AS position, * EXCLUDE (place, skipped) FROM ranked WHERE place <= 3
UNION ALL
SELECT 'highest', (place - skipped)::INTEGER, * EXCLUDE (place, skipped) FROM ranked WHERE place > skipped
