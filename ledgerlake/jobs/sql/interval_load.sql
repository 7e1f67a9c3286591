SELECT DISTINCT time_bucket(INTERVAL 4 HOUR, event_ts) AS interval_start,
    NULL::TIMESTAMP AS created_ts, * EXCLUDE (record_no, event_ts)
FROM {{load_window}}
