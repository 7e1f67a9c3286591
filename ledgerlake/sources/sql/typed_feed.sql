-- Every feed row, with `typed` and `bad_fields`.
WITH raw AS (FROM txn_feed)
FROM {{typed_fields}}
