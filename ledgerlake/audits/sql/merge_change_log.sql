SELECT change_no, if(is_stored, 'update', 'insert') AS change_kind, step, origin_id, destination_id,
    stored.amount AS old_amount, latest.amount AS new_amount,
    stored.fraud AS old_fraud, latest.fraud AS new_fraud
FROM {{dedup_keep_last}} AS latest
LEFT JOIN (SELECT *, true AS is_stored FROM lake_transactions) AS stored
    USING (step, origin_id, destination_id)
WHERE is_stored IS NULL
    OR stored.amount IS DISTINCT FROM latest.amount
    OR stored.fraud IS DISTINCT FROM latest.fraud
