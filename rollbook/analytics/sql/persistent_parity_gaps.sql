WITH $returns,
years AS (
    SELECT school_id, ay_start, sum(male_enrollment) AS male, sum(female_enrollment) AS female,
           CASE WHEN female / nullif(male, 0) < 0.97 THEN 'Male-dominant gap'
                WHEN female / nullif(male, 0) > 1.03 THEN 'Female-dominant gap' END AS parity_status
    FROM returns
    GROUP BY school_id, ay_start
),
marked AS (
    SELECT *, lag(parity_status) OVER school = parity_status AND lag(ay_start) OVER school + 1 = ay_start AS continues
    FROM years
    WINDOW school AS (PARTITION BY school_id ORDER BY ay_start)
),
runs AS (
    SELECT *, max(if(continues, NULL, ay_start)) OVER (PARTITION BY school_id ORDER BY ay_start) AS first_year
    FROM marked
)
SELECT school_id, first_year, max(ay_start) AS last_year, parity_status,
       sum(male)::BIGINT AS male_learners, sum(female)::BIGINT AS female_learners
FROM runs
GROUP BY school_id, first_year, parity_status
HAVING count(*) >= 3
