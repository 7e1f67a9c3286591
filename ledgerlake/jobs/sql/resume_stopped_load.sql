WITH steps AS (
    SELECT step, TIMESTAMP '2024-03-01' + to_hours((step - 1) // 4 * 4) AS start
    FROM range(1, 745) AS hours(step)
), unfinished AS (
    SELECT step
    FROM steps ANTI JOIN load_attempts
        ON outcome = 'ok' AND interval_start = start AND interval_end = start + INTERVAL 4 HOUR
)
FROM lake_transactions ANTI JOIN unfinished USING (step)
UNION ALL BY NAME
FROM {{distinct_feed_records}} SEMI JOIN unfinished USING (step)
