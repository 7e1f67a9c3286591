WITH source AS (FROM {{distinct_feed_records}}),
stored AS (SELECT * EXCLUDE (created_ts) FROM lake_transactions),
findings AS (
    SELECT step, 'source' AS kind FROM source
    UNION ALL SELECT step, 'stored' FROM stored
    UNION ALL SELECT step, 'different' FROM (SELECT DISTINCT * FROM stored)
    UNION ALL SELECT step, 'missing' FROM (FROM source EXCEPT FROM stored)
    UNION ALL SELECT step, 'unexpected' FROM (FROM stored EXCEPT FROM source)
)
SELECT step, count(*) FILTER (kind = 'source') AS n_source,
    count(*) FILTER (kind = 'stored') AS n_lake,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'unexpected') AS n_unexpected,
    n_lake - count(*) FILTER (kind = 'different') AS n_extra_copies
FROM findings
GROUP BY step
