-- Newest value per key by highest offset; keys whose newest value is null are absent.
WITH newest AS (
    SELECT key, value FROM text_records WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
)
SELECT key, value FROM newest WHERE value IS NOT NULL
