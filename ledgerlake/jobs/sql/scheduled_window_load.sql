SELECT DISTINCT request_id, window_start, window_end, typed.*
FROM {{scheduled_windows}} JOIN {{typed_feed}} ON event_ts >= window_start AND event_ts < window_end
WHERE len(bad_fields) = 0
