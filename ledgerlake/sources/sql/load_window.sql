SELECT * EXCLUDE (received_ts, flagged)
FROM {{feed_records}}
WHERE event_ts >= TIMESTAMP '2024-03-01' AND event_ts < TIMESTAMP '2024-03-31 22:30:00'
