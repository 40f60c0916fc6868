SELECT (row_number() OVER (ORDER BY ay_start, ay_end, sy))::INTEGER AS year_id, *,
       (ay_start IN (2020, 2021))::INTEGER AS is_pandemic_year
FROM (SELECT DISTINCT sy, ay_start, ay_end FROM enrollment_history)
