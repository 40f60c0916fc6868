WITH $returns, $schools,
sizes AS (
    SELECT ay_start, region_clean, school_id, sum(total_enrollment)::BIGINT AS total_learners FROM returns GROUP BY ALL
)
SELECT ay_start, region_clean AS region_name,
       (row_number() OVER (PARTITION BY ay_start, region_clean ORDER BY total_learners DESC, school_id))::INTEGER
           AS position,
       school_id, school_name, total_learners,
       100 * total_learners / nullif(sum(total_learners) OVER (PARTITION BY ay_start, region_clean), 0) AS pct_of_region
FROM sizes LEFT JOIN schools USING (school_id)
QUALIFY position <= 5
