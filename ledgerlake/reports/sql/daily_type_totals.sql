SELECT ['day_type', 'day', 'type', 'all'][1 + grouping(day_no, type)] AS grain, day_no, type,
    count(*) AS n_rows, count(*) FILTER (fraud) AS n_fraud, count(DISTINCT origin_id) AS n_origins,
    coalesce(sum(finite_amount), 0) AS total_amount,
    coalesce(sum(finite_amount) FILTER (fraud), 0) AS fraud_amount
FROM {{dated_lake}}
GROUP BY CUBE (day_no, type)
