WITH latest AS (
    SELECT * EXCLUDE (record_no)
    FROM {{shape_transactions}}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY step, origin_id, destination_id)
)
FROM {{restated_lake}}
