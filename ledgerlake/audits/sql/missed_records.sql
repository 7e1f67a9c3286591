SELECT record_no, event_ts, received_ts,
    CASE WHEN event_ts IS NULL THEN 'no_time'
         WHEN count(attempt_id) > 0 THEN 'late'
         ELSE 'not_covered' END AS reason
FROM txn_feed
LEFT JOIN (FROM load_attempts WHERE outcome = 'ok')
    ON interval_start <= event_ts AND event_ts < interval_end
GROUP BY record_no, event_ts, received_ts
HAVING count(*) FILTER (received_ts <= started_ts) = 0
