SELECT (row_number() OVER (ORDER BY grade_order))::INTEGER AS position, grade_name, gpi, parity_status
FROM ($vw_gender_parity)
WHERE sy = '2023-2024' AND grade_order BETWEEN 7 AND 10
