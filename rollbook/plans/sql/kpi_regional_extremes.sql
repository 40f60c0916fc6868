WITH ranked AS (
    SELECT row_number() OVER (ORDER BY total_learners DESC, region_name) AS place,
           greatest(count(*) OVER () - 3, 0) AS skipped, region_name, total_learners, regional_gpi
    FROM ($vw_regional_enrollment)
    WHERE sy = '2023-2024'
)
SELECT 'top' AS side, place::INTEGER AS position, * EXCLUDE (place, skipped) FROM ranked WHERE place <= 3
UNION ALL
SELECT 'bottom', (place - skipped)::INTEGER, * EXCLUDE (place, skipped) FROM ranked WHERE place > skipped
