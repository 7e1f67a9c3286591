-- The month in spans that the intervals in `loads` cover equally often, with their feed records.
WITH bounds AS (
    SELECT unnest([interval_start, interval_end]) AS span_start FROM loads
    UNION
    SELECT TIMESTAMP '2024-03-01'
), levels AS (
    SELECT span_start, count(interval_start) AS times_loaded
    FROM bounds LEFT JOIN loads ON interval_start <= span_start AND span_start < interval_end
    WHERE span_start >= TIMESTAMP '2024-03-01' AND span_start < TIMESTAMP '2024-04-01'
    GROUP BY span_start
    QUALIFY times_loaded IS DISTINCT FROM lag(times_loaded) OVER (ORDER BY span_start)
), spans AS (
    SELECT *, lead(span_start, 1, TIMESTAMP '2024-04-01') OVER (ORDER BY span_start) AS span_end
    FROM levels
)
SELECT span_start, span_end, times_loaded, count(event_ts) AS n_records
FROM spans LEFT JOIN txn_feed ON event_ts >= span_start AND event_ts < span_end
GROUP BY ALL
