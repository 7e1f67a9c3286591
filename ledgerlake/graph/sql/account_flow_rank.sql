WITH RECURSIVE flows AS (
    SELECT if(type = 'CASH_IN', destination_id, origin_id) AS payer,
        if(type = 'CASH_IN', origin_id, destination_id) AS payee, amount
    FROM lake_transactions
    WHERE origin_id <> destination_id AND isfinite(amount) AND amount > 0
), shares AS (
    SELECT payer, payee, amount / sum(amount) OVER (PARTITION BY payer) AS share FROM flows
), accounts AS (
    SELECT account_id, count(*) OVER () AS n
    FROM (SELECT payer AS account_id FROM flows UNION SELECT payee FROM flows)
), scores AS (
    SELECT 0 AS iteration, account_id, 1 / n AS score FROM accounts
    UNION ALL (
        WITH inflows AS (
            SELECT payee AS account_id, sum(score * share) AS inflow
            FROM scores JOIN shares ON account_id = payer
            GROUP BY payee
        ), unspent AS (
            SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN shares ON account_id = payer
        )
        SELECT iteration + 1, account_id,
            0.15 / n + 0.85 * (coalesce(inflow, 0) + (FROM unspent) / n)
        FROM scores JOIN accounts USING (account_id) LEFT JOIN inflows USING (account_id)
        WHERE iteration < 20
    )
)
SELECT account_id, score FROM scores WHERE iteration = 20
