WITH used AS (FROM {{feed_records}} WHERE isfinite(amount) AND amount > 0)
SELECT sent.record_no AS transfer_record_no, taken.record_no AS cash_out_record_no,
    taken.origin_id AS account_id, sent.event_ts AS transfer_ts, taken.event_ts AS cash_out_ts,
    sent.amount AS transfer_amount, taken.amount AS cash_out_amount
FROM used AS sent JOIN used AS taken ON taken.origin_id = sent.destination_id
WHERE sent.type = 'TRANSFER' AND taken.type = 'CASH_OUT'
    AND taken.event_ts BETWEEN sent.event_ts AND sent.event_ts + INTERVAL 4 HOUR
    AND taken.amount BETWEEN sent.amount / 2 AND sent.amount
