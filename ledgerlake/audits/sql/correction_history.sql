WITH marked AS (
    SELECT *, lag(change_no) OVER in_key IS NULL
        OR amount IS DISTINCT FROM lag(amount) OVER in_key
        OR fraud IS DISTINCT FROM lag(fraud) OVER in_key AS is_start
    FROM txn_corrections
    WHERE step IS NOT NULL AND origin_id IS NOT NULL AND destination_id IS NOT NULL
    WINDOW in_key AS (PARTITION BY step, origin_id, destination_id ORDER BY change_no)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (
        PARTITION BY step, origin_id, destination_id ORDER BY change_no
    ) AS version_no
    FROM marked
), versions AS (
    SELECT step, origin_id, destination_id, version_no, max(amount) AS amount, max(fraud) AS fraud,
        count(*) AS n_corrections, min(change_no) AS from_change_no,
        arg_min(received_ts, change_no) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (
    PARTITION BY step, origin_id, destination_id ORDER BY version_no
) AS valid_to
FROM versions
