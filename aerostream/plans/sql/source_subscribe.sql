-- Every distinct record of topic 'lines' over all partitions.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM text_records WHERE topic = 'lines'
