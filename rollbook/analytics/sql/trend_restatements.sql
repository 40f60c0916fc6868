WITH $facts,
months AS (
    SELECT ay_start, date_trunc('month', make_timestamp(epoch_us(processed_at)))::DATE AS month_start,
           sum(total_enrollment)::BIGINT AS added_learners
    FROM facts
    GROUP BY ALL
)
SELECT *, (sum(added_learners) OVER (PARTITION BY ay_start ORDER BY month_start))::BIGINT AS reported_learners,
       100 * reported_learners / nullif(sum(added_learners) OVER (PARTITION BY ay_start), 0) AS pct_of_final
FROM months
