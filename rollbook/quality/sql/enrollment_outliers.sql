WITH $returns,
usual AS (
    SELECT school_id, median(total_enrollment::DOUBLE) AS median_total, mad(total_enrollment::DOUBLE) AS mad
    FROM returns
    GROUP BY school_id
    HAVING count(*) >= 8
)
SELECT silver_id, school_id, ay_start, grade_level, total_enrollment, median_total, mad
FROM returns JOIN usual USING (school_id)
WHERE abs(total_enrollment - median_total) > 10 * greatest(mad, 1)
