WITH enrollment_history AS ($transform_silver)
SELECT * FROM ($vw_regional_enrollment)
