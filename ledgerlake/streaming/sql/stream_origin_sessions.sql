WITH paused AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY origin_id ORDER BY event_ts) AS pause
    FROM {{sender_records}}
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY origin_id ORDER BY event_ts
    ) AS session_no
    FROM paused
)
SELECT origin_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    count(*) AS n_records, count(*) FILTER (fraud) AS n_fraud
FROM numbered
GROUP BY origin_id, session_no
