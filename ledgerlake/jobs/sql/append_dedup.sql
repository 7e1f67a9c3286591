FROM lake_transactions
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (change_no, received_ts) FROM txn_corrections
