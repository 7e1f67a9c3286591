-- The good feed records, typed, with the feed's own columns beside them.
SELECT record_no, event_ts, received_ts, flagged, typed.*
FROM {{typed_feed}}
WHERE len(bad_fields) = 0
