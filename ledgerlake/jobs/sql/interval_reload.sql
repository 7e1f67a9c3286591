FROM lake_transactions WHERE step IS NULL OR step NOT BETWEEN 217 AND 384
UNION ALL BY NAME
FROM {{distinct_feed_records}} WHERE step BETWEEN 217 AND 384
