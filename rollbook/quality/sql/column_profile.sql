WITH columns AS (
    SELECT unnest(['sy', 'ay_start', 'ay_end', 'region', 'school_type', 'grade_level',
                   'male_enrollment', 'female_enrollment', 'total_enrollment']) AS column_name
),
counted AS (
    SELECT column_name, value, regexp_replace(value, $padding, '', 'g') AS stripped, count(*) AS uses
    FROM (SELECT * EXCLUDE (bronze_id, source_file, ingested_at, school_id) FROM enrollment_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(uses) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(uses) FILTER (stripped = ''), 0)::BIGINT AS blank_rows,
       coalesce(sum(uses) FILTER (stripped NOT IN ('', value)), 0)::BIGINT AS padded_rows,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(uses) FILTER (value IS NOT NULL) AS top_rows
FROM columns LEFT JOIN counted USING (column_name)
GROUP BY column_name
