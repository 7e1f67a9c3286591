WITH records AS (FROM {{feed_records}} WHERE event_ts IS NOT NULL),
readings AS (
    SELECT origin_id AS account_id, origin_new_balance AS balance, event_ts, record_no, 1 AS side
    FROM records
    UNION ALL
    SELECT destination_id, destination_new_balance, event_ts, record_no, 2 FROM records
)
SELECT account_id, balance, event_ts AS as_of_ts, record_no
FROM readings
WHERE starts_with(account_id, 'C') AND isfinite(balance)
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id ORDER BY event_ts DESC, record_no DESC, side DESC
)
