-- One merge after another, each on the table that the day before left.
WITH RECURSIVE dated AS (
    SELECT *, dense_rank() OVER (ORDER BY received_ts::DATE) AS turn FROM txn_corrections
), states AS (
    SELECT 0::BIGINT AS turn, list(lake_transactions) AS stored FROM lake_transactions
    UNION ALL (
        WITH target AS (SELECT unnest(stored, recursive := true) FROM states),
            delivery AS (
                SELECT * EXCLUDE (turn) FROM dated WHERE turn = (SELECT turn + 1 FROM states)
            )
        SELECT (SELECT turn + 1 FROM states), list(merged)
        FROM {{corrected_rows}} AS merged
        HAVING EXISTS (FROM delivery)
    )
)
SELECT unnest(stored, recursive := true) FROM states WHERE turn = (SELECT max(turn) FROM states)
