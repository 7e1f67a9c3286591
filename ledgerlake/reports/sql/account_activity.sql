WITH named AS (
    SELECT *, unnest(list_distinct([origin_id, destination_id])) AS account_id FROM {{dated_lake}}
)
SELECT account_id, count(*) FILTER (origin_id = account_id) AS n_as_origin,
    count(*) FILTER (destination_id = account_id) AS n_as_destination,
    coalesce(sum(finite_amount) FILTER (origin_id = account_id), 0) AS amount_as_origin,
    coalesce(sum(finite_amount) FILTER (destination_id = account_id), 0) AS amount_as_destination,
    count(DISTINCT if(origin_id = account_id, destination_id, origin_id))
        FILTER (origin_id <> destination_id) AS n_counterparties,
    count(*) FILTER (fraud) AS n_fraud, min(step) AS first_step, max(step) AS last_step
FROM named
GROUP BY account_id
