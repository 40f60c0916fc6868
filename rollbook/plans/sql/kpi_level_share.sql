SELECT (row_number() OVER (ORDER BY pct_of_year DESC NULLS LAST, education_level))::INTEGER AS position,
       education_level, total_learners, pct_of_year
FROM ($vw_education_level_summary)
WHERE sy = '2023-2024'
