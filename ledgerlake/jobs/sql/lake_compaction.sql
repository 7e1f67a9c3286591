SELECT min(created_ts) AS created_ts, * EXCLUDE (created_ts) FROM lake_transactions GROUP BY ALL
