WITH $returns
SELECT coalesce(link.final_school_id, school_id) AS final_school_id, ay_start,
       count(DISTINCT school_id) AS reporting_schools, sum(total_enrollment)::BIGINT AS total_learners
FROM returns LEFT JOIN ($school_successors) AS link USING (school_id)
GROUP BY ALL
