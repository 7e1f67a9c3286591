-- The good feed records that say who started them and when.
SELECT *, if(isfinite(amount), amount, NULL) AS finite_amount
FROM {{feed_records}}
WHERE event_ts IS NOT NULL AND origin_id IS NOT NULL
