WITH records AS (
    SELECT record_no, event_ts, typed.*
    FROM {{typed_feed}}
    WHERE len(bad_fields) = 0 AND event_ts IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY typed)
), movements AS (
    SELECT record_no, 'origin' AS side, origin_id AS account_id, event_ts,
        origin_old_balance AS old_balance, origin_new_balance AS new_balance
    FROM records
    UNION ALL
    SELECT record_no, 'destination', destination_id, event_ts,
        destination_old_balance, destination_new_balance
    FROM records
)
SELECT * EXCLUDE (new_balance), lag(record_no) OVER in_account AS previous_record_no,
    lag(new_balance) OVER in_account AS previous_new_balance
FROM movements
WHERE starts_with(account_id, 'C') AND isfinite(old_balance) AND isfinite(new_balance)
WINDOW in_account AS (PARTITION BY account_id ORDER BY event_ts, record_no, side DESC)
QUALIFY abs(old_balance - previous_new_balance) > 0.005
