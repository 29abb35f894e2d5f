-- Every four-byte population update as a typed row.
WITH n AS (
    SELECT "partition", "offset", key, ('0x' || hex(value))::BIGINT AS u
    FROM population_records WHERE octet_length(value) = 4
)
SELECT "partition", "offset", key AS country,
    CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS population
FROM n
