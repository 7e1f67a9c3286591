WITH latest AS (
    FROM {{feed_records}}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY step, origin_id, destination_id)
)
SELECT lake.*, event_ts,
    if(record_no IS NULL, NULL, flagged IS NOT DISTINCT FROM '1') AS flagged
FROM lake_transactions AS lake LEFT JOIN latest USING (step, origin_id, destination_id)
