WITH $facts,
points AS (
    SELECT region_name, grade_name, ay_start, sum(female_enrollment) / sum(male_enrollment) AS gpi
    FROM facts
    WHERE ay_start BETWEEN 2018 AND 2023
    GROUP BY ALL
    HAVING sum(male_enrollment) > 0
)
SELECT region_name, grade_name, count(*)::INTEGER AS years,
       avg(gpi) + covar_pop(gpi, ay_start) / var_pop(ay_start) * (2018 - avg(ay_start)) AS fitted_2018,
       avg(gpi) + covar_pop(gpi, ay_start) / var_pop(ay_start) * (2024 - avg(ay_start)) AS fitted_2024
FROM points
GROUP BY region_name, grade_name
HAVING count(*) >= 3
