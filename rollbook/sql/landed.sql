-- The landed rows, with the content in which copies agree.
landed AS (
    SELECT *,
           [school_id::VARCHAR, sy, ay_start, ay_end, region, school_type, grade_level,
            male_enrollment, female_enrollment, total_enrollment] AS content
    FROM enrollment_raw
)
