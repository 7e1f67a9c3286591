-- Every line with its unquoted fields; empty ones are null.
SELECT *, [
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM (
    SELECT * REPLACE (
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line_text
    )
    FROM csv_lines
)
