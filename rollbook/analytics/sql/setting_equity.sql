WITH $returns, $entries,
placed AS (
    SELECT returns.*, setting
    FROM returns
    ASOF LEFT JOIN entries AS entry ON entry.school_id = returns.school_id AND processed_at >= changed_at
)
SELECT ay_start, setting, count(DISTINCT school_id) AS schools, sum(total_enrollment)::BIGINT AS total_learners,
       sum(female_enrollment) / nullif(sum(male_enrollment), 0) AS gpi,
       100 * sum(total_enrollment) FILTER (grade_order = 10)
           / nullif(sum(total_enrollment) FILTER (grade_order = 7), 0) AS survival_pct
FROM placed
GROUP BY ay_start, setting
