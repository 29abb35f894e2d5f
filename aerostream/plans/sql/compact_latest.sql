-- The newest whole record per key; deleted keys dropped.
WITH newest AS (
    SELECT * FROM text_records WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM newest WHERE value IS NOT NULL
