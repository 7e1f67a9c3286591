FROM lake_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (change_no, received_ts)
FROM {{dedup_keep_last}} ANTI JOIN lake_transactions USING (step, origin_id, destination_id)
