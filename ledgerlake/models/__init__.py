"""Models trained on the lake and the feed: fraud, account segments, anomalies and load volume."""
