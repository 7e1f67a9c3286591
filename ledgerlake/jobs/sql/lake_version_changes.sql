SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS n_added
FROM (SELECT *, 1 AS sign FROM {{merge_upsert}} UNION ALL SELECT *, -1 FROM lake_transactions)
GROUP BY ALL
HAVING n_added <> 0
