WITH daily AS (
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, event_type, ts::DATE
        ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST
    )
)
SELECT user_id, event_type, first(event_id ORDER BY ts) AS event_id, max(ts) AS ts,
    last(value ORDER BY ts) AS value
FROM daily
GROUP BY user_id, event_type
