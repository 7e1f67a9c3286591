SELECT file_id, count(*) AS n_records,
    arg_min(length(line_text), line_no)::INTEGER AS record_size,
    least(greatest(15728640 // record_size, 1000), 200000) AS batch_size,
    ceil(n_records / batch_size)::BIGINT AS total_batches,
    n_records * record_size / 1048576 AS size_mb
FROM csv_lines
WHERE line_no > 1 AND line_text <> ''
GROUP BY file_id
