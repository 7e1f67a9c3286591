WITH payments AS (
    SELECT DISTINCT destination_id, origin_id, step,
        min(step) OVER (PARTITION BY destination_id, origin_id) AS first_step
    FROM lake_transactions
    WHERE step IS NOT NULL AND origin_id <> destination_id
), hours AS (SELECT DISTINCT destination_id, step FROM payments)
SELECT hours.destination_id, hours.step, count(DISTINCT origin_id) AS n_origins_24h,
    count(DISTINCT origin_id) FILTER (first_step >= hours.step::BIGINT - 23) AS n_new_origins_24h
FROM hours JOIN payments
    ON hours.destination_id = payments.destination_id
    AND payments.step BETWEEN hours.step::BIGINT - 23 AND hours.step
GROUP BY ALL
HAVING n_origins_24h >= 3
