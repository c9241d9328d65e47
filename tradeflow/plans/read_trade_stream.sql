-- Every trade-topic record, once.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM trade_records
