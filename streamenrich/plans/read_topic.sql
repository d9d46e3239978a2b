-- Every stored record once, all columns as stored.
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType, headers
FROM topic_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
