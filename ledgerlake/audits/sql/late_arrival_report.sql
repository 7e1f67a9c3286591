WITH delays AS (
    SELECT received_ts, time_bucket(INTERVAL 4 HOUR, event_ts) AS interval_start,
        (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS delay
    FROM txn_feed
    WHERE event_ts IS NOT NULL
)
SELECT interval_start, count(*) AS n_records,
    count(*) FILTER (received_ts >= interval_start + INTERVAL 4 HOUR) AS n_late,
    count(*) FILTER (received_ts >= interval_start + INTERVAL 28 HOUR) AS n_day_late,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_seconds,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY interval_start
