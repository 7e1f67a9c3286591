SELECT type, fraud, n_rows, amounts[(n_rows * 50 + 99) // 100] AS p50,
    amounts[(n_rows * 90 + 99) // 100] AS p90, amounts[(n_rows * 99 + 99) // 100] AS p99
FROM (
    SELECT type, fraud, count(*) AS n_rows, list(amount ORDER BY amount) AS amounts
    FROM lake_transactions
    WHERE isfinite(amount)
    GROUP BY type, fraud
)
