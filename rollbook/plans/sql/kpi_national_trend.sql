SELECT (row_number() OVER (ORDER BY ay_start, sy))::INTEGER AS position, sy,
       format('{:,}', total_learners) AS total_learners, national_gpi,
       if(is_pandemic_year = 1, '⚠ COVID', '') AS flag
FROM ($vw_national_enrollment_trend)
