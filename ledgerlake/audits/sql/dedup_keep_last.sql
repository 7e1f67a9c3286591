SELECT *
FROM txn_corrections
QUALIFY change_no = max(change_no) OVER (PARTITION BY step, origin_id, destination_id)
