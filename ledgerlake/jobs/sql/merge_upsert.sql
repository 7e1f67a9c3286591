WITH target AS (FROM lake_transactions), delivery AS (FROM txn_corrections)
FROM {{corrected_rows}}
