WITH used AS (
    SELECT DISTINCT type, step, origin_id, destination_id, amount
    FROM lake_transactions
    WHERE step || origin_id || destination_id IS NOT NULL AND isfinite(amount) AND amount > 0
)
SELECT sent.* EXCLUDE (type), taken.step AS cash_out_step, taken.destination_id AS agent_id
FROM used AS sent JOIN used AS taken
    ON taken.origin_id = sent.destination_id AND taken.amount = sent.amount
    AND taken.step::BIGINT - sent.step BETWEEN 0 AND 24
WHERE sent.type = 'TRANSFER' AND taken.type = 'CASH_OUT'
QUALIFY 1 = row_number() OVER (PARTITION BY sent ORDER BY taken.step, taken.destination_id)
