-- Every record of every delivered file as a list of cells; the header is number 0.
tokens AS (
    SELECT file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT file_name,
               regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', '') || chr(10),
                                  '("(?:[^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS tokens
        FROM enrollment_files
    )
),
cells AS (
    SELECT file_name, place, regexp_replace(token, '(,|\r?\n)\z', '') AS cell,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
),
records AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line) - 1 AS row_no,
           list(if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell) ORDER BY place) AS cells
    FROM cells
    GROUP BY file_name, line
    HAVING count(*) > 1 OR NOT regexp_full_match(min(cell), '[ \t]*')
),
headers AS (
    SELECT file_name, [lower(regexp_replace(name, $padding, '', 'g')) FOR name IN cells] AS names
    FROM records
    WHERE row_no = 0
)
