WITH quarantined AS (SELECT bronze_id FROM ($quarantine_rejected_rows) WHERE issue_type = 'UNKNOWN_REGION'),
extended AS (
    SELECT * FROM region_aliases
    UNION
    SELECT region_name, region_name FROM region_aliases WHERE region_name NOT IN (SELECT spelling FROM region_aliases)
),
replayed AS (
    WITH region_aliases AS (SELECT * FROM extended), $landed, $assessed
    SELECT bronze_id, coalesce(assessed.issue_type, 'RECOVERED') AS outcome, cleaned.region_clean,
           cleaned.male_enrollment, cleaned.female_enrollment, cleaned.total_enrollment
    FROM assessed LEFT JOIN cleaned USING (bronze_id)
)
SELECT * FROM replayed JOIN quarantined USING (bronze_id)
