WITH latest AS (FROM {{dedup_keep_last}}),
merged AS (
    SELECT step, stored.type, change_no IS NOT NULL AS touched,
        if(touched, latest.amount, stored.amount) AS amount,
        if(touched, latest.fraud, stored.fraud) AS fraud
    FROM lake_transactions AS stored LEFT JOIN latest USING (step, origin_id, destination_id)
    UNION ALL
    SELECT step, type, true, amount, fraud
    FROM latest ANTI JOIN lake_transactions USING (step, origin_id, destination_id)
)
SELECT (floor((step::BIGINT - 1) / 24) + 1)::INTEGER AS day_no, type,
    count(*) AS n_rows, count(*) FILTER (fraud) AS n_fraud,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    bool_or(touched) AS refreshed
FROM merged
GROUP BY ALL
