WITH $landed
SELECT bronze_id,
       md5(to_json(['ay_end', 'ay_start', 'female_enrollment', 'grade_level', 'male_enrollment', 'region',
                    'school_id', 'school_type', 'sy', 'total_enrollment'])
           || to_json([ay_end, ay_start, female_enrollment, grade_level, male_enrollment, region,
                       school_id::VARCHAR, school_type, sy, total_enrollment])) AS row_hash,
       count(*) OVER (PARTITION BY content) AS copies
FROM landed
