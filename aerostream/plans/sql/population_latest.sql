-- Current population per country from four-byte big-endian updates; deletes applied.
WITH usable AS (
    SELECT key, value, "partition", "offset" FROM population_records
    WHERE key IS NOT NULL AND (value IS NULL OR octet_length(value) = 4)
), newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
), n AS (
    SELECT key, ('0x' || hex(value))::BIGINT AS u FROM newest WHERE value IS NOT NULL
)
SELECT key AS country, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS population
FROM n
