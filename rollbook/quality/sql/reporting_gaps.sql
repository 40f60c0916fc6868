WITH $returns,
period AS (SELECT * FROM returns WHERE ay_start BETWEEN 2018 AND 2023),
expected AS (SELECT DISTINCT school_id, grade_level, unnest(range(2018, 2024))::INTEGER AS year FROM period),
holes AS (
    SELECT school_id, grade_level, year,
           max(ay_start) FILTER (ay_start < year) AS previous_year,
           min(ay_start) FILTER (ay_start > year) AS next_year,
           arg_max(total_enrollment, ay_start) FILTER (ay_start < year) AS previous_total,
           arg_min(total_enrollment, ay_start) FILTER (ay_start > year) AS next_total
    FROM expected JOIN period USING (school_id, grade_level)
    GROUP BY ALL
    HAVING NOT bool_or(ay_start = year) AND year BETWEEN min(ay_start) AND max(ay_start)
)
SELECT school_id, grade_level, year AS ay_start, previous_year, next_year,
       previous_total + (next_total - previous_total) * (year - previous_year) / (next_year - previous_year)
           AS estimated_total,
       NOT EXISTS (FROM period WHERE period.school_id = holes.school_id AND period.ay_start = year) AS whole_school
FROM holes
