FROM lake_transactions
UNION ALL
SELECT TIMESTAMP '2024-04-01', *
FROM {{distinct_feed_records}}
WHERE step > (SELECT coalesce(max(step), 0) FROM lake_transactions) AND step <= 744
