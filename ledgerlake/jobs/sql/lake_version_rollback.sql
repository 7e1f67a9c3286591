WITH first_version AS (
    WITH target AS (FROM lake_transactions),
        delivery AS (FROM txn_corrections WHERE received_ts < TIMESTAMP '2024-03-11')
    FROM {{corrected_rows}}
), second_version AS (
    WITH target AS (FROM first_version),
        delivery AS (
            FROM txn_corrections
            WHERE received_ts >= TIMESTAMP '2024-03-11' AND received_ts < TIMESTAMP '2024-03-21'
        )
    FROM {{corrected_rows}}
)
FROM second_version
