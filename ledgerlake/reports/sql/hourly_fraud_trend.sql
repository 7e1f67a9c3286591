WITH hours AS (
    SELECT step, count(*) AS n_rows, count(fraud) AS n_labelled, count(*) FILTER (fraud) AS n_fraud
    FROM lake_transactions
    WHERE step IS NOT NULL
    GROUP BY step
)
SELECT *, (sum(n_rows) OVER last_day)::BIGINT AS n_rows_24h,
    sum(n_fraud) OVER last_day / nullif(sum(n_labelled) OVER last_day, 0) AS fraud_rate_24h,
    (sum(n_fraud) OVER (ORDER BY step))::BIGINT AS n_fraud_to_date
FROM hours
WINDOW last_day AS (ORDER BY step::BIGINT RANGE 23 PRECEDING)
