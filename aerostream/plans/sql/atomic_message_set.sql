-- Every distinct message record once, bytes unchanged.
SELECT DISTINCT "partition", "offset", key, value FROM message_records
