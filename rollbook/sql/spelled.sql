-- The landed rows with their stripped region and the official name that it resolves to.
spelled AS (
    SELECT *
    FROM (SELECT *, coalesce(regexp_replace(region, $padding, '', 'g'), '') AS spelling FROM enrollment_raw)
    LEFT JOIN (SELECT * FROM region_aliases WHERE spelling <> '') USING (spelling)
)
