WITH $entries,
checked AS (
    SELECT silver_id, silver.school_id,
           CASE WHEN silver.school_id NOT IN (SELECT school_id FROM school_register) THEN ['UNREGISTERED']
                WHEN entry_id IS NULL THEN ['NOT_YET_REGISTERED']
                WHEN region_name <> region_clean THEN ['REGION_DIFFERS', region_name]
                WHEN school_type <> school_type_clean THEN ['TYPE_DIFFERS', school_type]
           END AS finding,
           entry_id
    FROM enrollment_history AS silver
    ASOF LEFT JOIN entries AS entry ON entry.school_id = silver.school_id AND processed_at >= changed_at
    WHERE silver.school_id IS NOT NULL
)
SELECT silver_id, school_id, finding[1] AS problem, entry_id, finding[2] AS register_value
FROM checked
WHERE finding IS NOT NULL
