-- Every distinct record of partition 0 of topic 'lines'.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM text_records WHERE topic = 'lines' AND "partition" = 0
