WITH records AS (
    SELECT * EXCLUDE (created_ts), count(*) AS n_copies FROM lake_transactions GROUP BY ALL
), keys AS (
    SELECT 'origin_id' AS key_columns, origin_id IS NULL AS has_null,
        sum(n_copies)::BIGINT AS n_rows, count(*) AS n_records
    FROM records GROUP BY origin_id
    UNION ALL
    SELECT 'step,origin_id', step || origin_id IS NULL, sum(n_copies), count(*)
    FROM records GROUP BY step, origin_id
    UNION ALL
    SELECT 'step,origin_id,destination_id', step || origin_id || destination_id IS NULL,
        sum(n_copies), count(*)
    FROM records GROUP BY step, origin_id, destination_id
    UNION ALL
    SELECT 'step,type,amount,origin_id,destination_id',
        step || type || amount || origin_id || destination_id IS NULL, sum(n_copies), count(*)
    FROM records GROUP BY step, type, amount, origin_id, destination_id
), candidates(key_columns) AS (
    VALUES ('origin_id'), ('step,origin_id'), ('step,origin_id,destination_id'),
        ('step,type,amount,origin_id,destination_id')
)
SELECT key_columns, coalesce(sum(n_rows) FILTER (has_null), 0)::BIGINT AS n_null_key_rows,
    count(*) FILTER (NOT has_null) AS n_keys,
    count(*) FILTER (NOT has_null AND n_rows > 1) AS n_repeated_keys,
    count(*) FILTER (NOT has_null AND n_records > 1) AS n_conflicting_keys,
    coalesce(max(n_rows) FILTER (NOT has_null), 0)::BIGINT AS max_rows_per_key
FROM candidates LEFT JOIN keys USING (key_columns)
GROUP BY key_columns
