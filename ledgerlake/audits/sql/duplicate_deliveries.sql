WITH files AS (
    SELECT file_id, count(*) AS n_lines,
        string_agg(line_no || ' ' || line_text, chr(10) ORDER BY line_no) AS content
    FROM csv_lines
    GROUP BY file_id
)
SELECT file_id, n_lines, min(file_id) OVER (PARTITION BY content) AS original_id,
    file_id <> original_id AS is_copy
FROM files
