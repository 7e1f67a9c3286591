WITH hours AS (
    SELECT origin_id, step, count(*) AS n_rows,
        coalesce(sum(finite_amount) FILTER (amount > 0), 0) AS amount
    FROM {{dated_lake}}
    WHERE origin_id IS NOT NULL AND step IS NOT NULL
    GROUP BY origin_id, step
)
SELECT origin_id, step, n_rows, (sum(n_rows) OVER last_day)::BIGINT AS n_rows_24h,
    sum(amount) OVER last_day AS amount_24h,
    step::BIGINT - lag(step) OVER (PARTITION BY origin_id ORDER BY step) AS steps_since_previous
FROM hours
WINDOW last_day AS (PARTITION BY origin_id ORDER BY step::BIGINT RANGE 23 PRECEDING)
