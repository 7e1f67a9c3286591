-- The lake after each record of `latest` has replaced the values of its key's rows or was inserted.
FROM lake_transactions ANTI JOIN latest USING (step, origin_id, destination_id)
UNION ALL
SELECT created_ts, latest.*
FROM latest LEFT JOIN lake_transactions USING (step, origin_id, destination_id)
