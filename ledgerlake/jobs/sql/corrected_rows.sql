-- The table `target` after merging the corrections in `delivery`.
WITH latest AS (
    FROM delivery
    QUALIFY change_no = max(change_no) OVER (PARTITION BY step, origin_id, destination_id)
)
SELECT target.* REPLACE (
    if(change_no IS NULL, target.amount, latest.amount) AS amount,
    if(change_no IS NULL, target.fraud, latest.fraud) AS fraud
)
FROM target LEFT JOIN latest USING (step, origin_id, destination_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_no, received_ts)
FROM latest ANTI JOIN target USING (step, origin_id, destination_id)
