-- The lake's rows with their day, and their amount where it is finite.
SELECT *, (floor((step::BIGINT - 1) / 24) + 1)::INTEGER AS day_no,
    if(isfinite(amount), amount, NULL) AS finite_amount
FROM lake_transactions
