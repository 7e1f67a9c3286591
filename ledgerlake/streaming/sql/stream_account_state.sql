SELECT origin_id, count(*) AS n_records, count(*) FILTER (fraud) AS n_fraud,
    max(finite_amount) AS max_amount, max(event_ts) AS last_event_ts,
    last(record_no ORDER BY event_ts, record_no) AS last_record_no,
    last(origin_new_balance ORDER BY event_ts, record_no) AS last_balance
FROM {{sender_records}}
GROUP BY origin_id
