SELECT request_id, fetch_start, fetch_end, interval_minutes,
    CASE WHEN window_start IS NULL THEN 'malformed_start'
         WHEN window_end IS NULL THEN 'malformed_end'
         WHEN interval_minutes <= 0 THEN 'length_not_positive' END AS refusal
FROM {{requested_windows}}
WHERE refusal IS NOT NULL AND coalesce(fetch_start, fetch_end) IS NOT NULL
