school_id, sy, ay_start, ay_end, region_clean, school_type_clean, grade_level,
male_enrollment, female_enrollment, total_enrollment, total_recalculated
