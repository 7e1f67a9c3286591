WITH latest AS (
    SELECT * EXCLUDE (change_no, received_ts)
    FROM {{dedup_keep_last}}
    WHERE step IS NOT NULL AND origin_id IS NOT NULL AND destination_id IS NOT NULL
)
FROM {{restated_lake}}
