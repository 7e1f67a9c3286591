SELECT * FROM {{distinct_feed_records}}
