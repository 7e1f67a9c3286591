WITH windowed AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM {{sender_records}}
)
SELECT origin_id, window_start, count(*) AS n_records,
    coalesce(sum(finite_amount), 0) AS total_amount
FROM windowed
GROUP BY origin_id, window_start
HAVING count(*) >= 4
