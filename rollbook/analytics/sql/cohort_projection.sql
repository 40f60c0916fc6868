WITH RECURSIVE $returns,
rates AS (
    SELECT later.school_id, later.grade_order,
           sum(later.total_enrollment) / nullif(sum(earlier.total_enrollment), 0) AS rate
    FROM returns AS later
    JOIN returns AS earlier ON earlier.school_id = later.school_id
     AND earlier.grade_order = later.grade_order - 1 AND earlier.ay_start = later.ay_start::BIGINT - 1
    WHERE later.ay_start BETWEEN 2019 AND 2023
    GROUP BY ALL
),
projected AS (
    SELECT school_id, grade_level, grade_order, ay_start, total_enrollment::DOUBLE AS total, coalesce(rate, 1) AS rate
    FROM returns LEFT JOIN rates USING (school_id, grade_order)
    WHERE ay_start = 2023
    UNION ALL
    SELECT this.school_id, this.grade_level, this.grade_order, this.ay_start + 1,
           coalesce(below.total * this.rate, this.total), this.rate
    FROM projected AS this
    LEFT JOIN projected AS below ON below.school_id = this.school_id AND below.grade_order = this.grade_order - 1
    WHERE this.ay_start < 2028
)
SELECT school_id, grade_level, ay_start, total AS projected_total FROM projected WHERE ay_start > 2023
