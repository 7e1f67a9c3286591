WITH RECURSIVE links AS (
    FROM lake_transactions
    WHERE type = 'TRANSFER' AND origin_id IS NOT NULL AND destination_id IS NOT NULL
), neighbours AS (
    SELECT origin_id AS a, destination_id AS b FROM links
    UNION
    SELECT destination_id, origin_id FROM links
), labels(account_id, component_id) USING KEY (account_id) AS (
    SELECT DISTINCT a, a FROM neighbours
    UNION ALL
    SELECT b, min(changed.component_id)
    FROM labels AS changed
    JOIN neighbours ON a = changed.account_id
    JOIN recurring.labels AS known ON b = known.account_id
    WHERE changed.component_id < known.component_id
    GROUP BY b
), frauds AS (
    SELECT component_id, count(DISTINCT (step, origin_id, destination_id)) AS n_frauds
    FROM links JOIN labels ON origin_id = account_id
    WHERE fraud
    GROUP BY component_id
)
SELECT account_id, component_id, count(*) OVER (PARTITION BY component_id) AS n_accounts,
    coalesce(n_frauds, 0) AS n_fraud_transfers
FROM labels LEFT JOIN frauds USING (component_id)
