-- The register entry that counts for each school and instant.
entries AS (
    SELECT * FROM school_register
    QUALIFY row_number() OVER (PARTITION BY school_id, changed_at ORDER BY entry_id DESC) = 1
)
