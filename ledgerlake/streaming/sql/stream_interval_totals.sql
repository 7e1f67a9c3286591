SELECT time_bucket(INTERVAL 4 HOUR, event_ts) AS interval_start, type, count(*) AS n_records,
    count(*) FILTER (fraud) AS n_fraud,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM {{feed_records}}
WHERE event_ts IS NOT NULL
GROUP BY ALL
