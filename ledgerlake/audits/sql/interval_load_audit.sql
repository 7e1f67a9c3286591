WITH intervals AS (
    SELECT start AS interval_start,
        least(start + INTERVAL 4 HOUR, TIMESTAMP '2024-03-31 22:30:00') AS interval_end
    FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31 22:30:00', INTERVAL 4 HOUR) AS t(start)
), fetched AS (
    SELECT interval_start, interval_end, count(record_no) AS n_fetched,
        count(*) FILTER (len(bad_fields) > 0) AS n_rejected
    FROM intervals LEFT JOIN {{typed_feed}}
        ON event_ts >= interval_start AND event_ts < interval_end
    GROUP BY ALL
), loaded AS (
    SELECT interval_start, count(*) AS n_rows, sum(amount) FILTER (isfinite(amount)) AS amount
    FROM {{interval_load}}
    GROUP BY ALL
)
SELECT fetched.*, n_fetched - n_rejected - coalesce(n_rows, 0) AS n_duplicates,
    coalesce(n_rows, 0) AS n_loaded, coalesce(amount, 0) AS total_amount
FROM fetched LEFT JOIN loaded USING (interval_start)
