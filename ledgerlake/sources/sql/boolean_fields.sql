WITH alarms AS (
    WITH raw AS (SELECT * REPLACE (flagged AS isfraud) FROM txn_feed)
    SELECT record_no, typed.fraud AS is_alarmed FROM {{typed_fields}}
)
SELECT record_no, typed.fraud, is_alarmed AS flagged, memo <> '' AS has_memo
FROM {{typed_feed}} JOIN alarms USING (record_no)
