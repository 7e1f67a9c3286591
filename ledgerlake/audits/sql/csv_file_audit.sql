WITH lines AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line_text <> '') AS n_lines
    FROM csv_lines
    GROUP BY file_id
), formed AS (
    SELECT file_id, count(*) AS n_formed FROM {{csv_data_lines}} GROUP BY file_id
), good AS (
    SELECT file_id, count(*) AS n_good, count(DISTINCT records) AS n_different
    FROM {{scan_transactions}} AS records
    GROUP BY file_id
)
SELECT file_id, accepted, missing_columns, n_lines,
    if(accepted, n_lines - coalesce(n_formed, 0), 0) AS n_malformed,
    coalesce(n_formed, 0) - coalesce(n_good, 0) AS n_rejected,
    coalesce(n_good - n_different, 0) AS n_duplicates,
    coalesce(n_different, 0) AS n_distinct
FROM {{csv_headers}}
JOIN lines USING (file_id) LEFT JOIN formed USING (file_id) LEFT JOIN good USING (file_id)
