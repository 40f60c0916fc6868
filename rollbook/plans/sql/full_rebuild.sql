WITH $loaded, $assessed, enrollment_history AS (SELECT * FROM silver)
SELECT * FROM ($vw_national_enrollment_trend)
