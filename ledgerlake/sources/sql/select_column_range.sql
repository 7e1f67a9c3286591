SELECT * EXCLUDE (record_no, event_ts, received_ts, flagged, memo) FROM txn_feed
