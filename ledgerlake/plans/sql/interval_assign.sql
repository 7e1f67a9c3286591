SELECT record_no, event_ts,
    CASE WHEN event_ts >= TIMESTAMP '2024-03-01' AND event_ts < TIMESTAMP '2024-03-31 22:30:00'
         THEN time_bucket(INTERVAL 4 HOUR, event_ts) END AS interval_start
FROM txn_feed
