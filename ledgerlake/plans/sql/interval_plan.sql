WITH valid AS (
    SELECT *, to_minutes(coalesce(interval_minutes, 240)) AS length
    FROM {{requested_windows}}
    WHERE window_start < window_end AND coalesce(interval_minutes, 240) > 0
), starts AS (
    SELECT *, unnest(range(window_start, window_end, length)) AS interval_start FROM valid
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY interval_start) AS interval_no,
    interval_start, least(interval_start + length, window_end) AS interval_end
FROM starts
