SELECT request_id, interval_no, interval_start, interval_end, count(event_ts) AS n_records,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM {{interval_plan}}
LEFT JOIN txn_feed ON event_ts >= interval_start AND event_ts < interval_end
GROUP BY ALL
