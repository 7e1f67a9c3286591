WITH counts AS (
    SELECT count(*) AS n_in, count(DISTINCT records) AS n_records,
        count(DISTINCT (step, origin_id, destination_id)) AS n_keys
    FROM (SELECT * EXCLUDE (change_no, received_ts) FROM txn_corrections) AS records
)
SELECT 'append' AS write_mode, n_in, n_in - n_records AS n_exact_dups, 0 AS n_key_dups,
    n_records AS n_out
FROM counts
UNION ALL
SELECT 'merge', n_in, n_in - n_records, n_records - n_keys, n_keys FROM counts
