WITH $grades, $landed, $assessed,
learners AS (
    SELECT assessed.start_year, assessed.copy_no, assessed.issue_type, coalesce(assessed.given_total, 0) AS given,
           silver.total_enrollment AS kept, silver.grade_level IN (SELECT grade_level FROM grades) AS is_fact
    FROM assessed LEFT JOIN silver USING (bronze_id)
)
SELECT start_year AS ay_start, sum(given)::DECIMAL(38, 0) AS reported,
       sum(if(copy_no > 1, given, 0))::DECIMAL(38, 0) AS in_copies,
       sum(if(copy_no = 1 AND issue_type IS NOT NULL, given, 0))::DECIMAL(38, 0) AS in_rejected,
       sum(coalesce(kept::HUGEINT - given, 0))::DECIMAL(38, 0) AS from_repairs,
       sum(if(NOT is_fact, kept, 0))::DECIMAL(38, 0) AS in_unknown_grades,
       sum(if(is_fact, kept, 0))::DECIMAL(38, 0) AS in_facts
FROM learners
GROUP BY start_year
