WITH labels AS (
    SELECT ay_start, ay_end, sy, count(*) AS row_count, min(silver_id) AS first_silver_id,
           ay_end::BIGINT - ay_start = 1 AND sy = format('{}-{}', ay_start, ay_end) AS is_usual
    FROM enrollment_history
    GROUP BY ay_start, ay_end, sy
),
conflicts AS (SELECT ay_start, ay_end, max(sy) AS reported_as FROM labels GROUP BY ALL HAVING bool_or(NOT is_usual))
SELECT * FROM labels JOIN conflicts USING (ay_start, ay_end)
