SELECT DISTINCT step, origin_id, destination_id, fraud
FROM lake_transactions
WHERE type = 'TRANSFER' AND step IS NOT NULL AND origin_id <> destination_id
