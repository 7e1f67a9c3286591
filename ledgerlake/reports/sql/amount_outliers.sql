WITH used AS (FROM lake_transactions WHERE isfinite(amount) AND amount > 0),
medians AS (
    SELECT origin_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM used
    GROUP BY origin_id
    HAVING count(*) >= 5
)
SELECT step, type, origin_id, destination_id, amount, fraud, median_amount,
    amount / median_amount AS times_median
FROM used JOIN medians USING (origin_id)
WHERE amount > 10 * median_amount
