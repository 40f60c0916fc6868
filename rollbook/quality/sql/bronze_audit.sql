SELECT count(DISTINCT source_file) AS file_count, count(*) AS rows_stored,
       count(*) - count(region) AS null_region, count(*) - count(total_enrollment) AS null_total,
       count(*) - count(region || total_enrollment) AS null_region_or_total
FROM enrollment_raw
