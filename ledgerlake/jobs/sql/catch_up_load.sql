FROM lake_transactions
UNION ALL BY NAME (
    SELECT * EXCLUDE (record_no)
    FROM {{shape_transactions}} SEMI JOIN {{missed_records}} USING (record_no)
    EXCEPT
    SELECT * EXCLUDE (created_ts) FROM lake_transactions
)
