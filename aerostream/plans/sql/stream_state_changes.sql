-- Counts per key and length totals per prefix that differ between the records before 15 February 2024 and all records.
WITH r AS (
    SELECT DISTINCT topic, partition, "offset", key, value, timestamp < TIMESTAMP '2024-02-15 00:00:00' AS early FROM text_records
), a AS (
    SELECT 'records_per_key' AS store, key, count(*) FILTER (early) AS n, count(*) FILTER (early) AS before, count(*) AS after
    FROM r WHERE key IS NOT NULL GROUP BY key
), t AS (
    SELECT lower(replace(substr(value, 1, 2), 'İ', 'i' || chr(775))) AS prefix, early,
        length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS size
    FROM r WHERE value IS NOT NULL
), b AS (
    SELECT 'sum_length_by_prefix' AS store, prefix AS key, count(*) FILTER (early) AS n, sum(size) FILTER (early) AS before, sum(size) AS after
    FROM t GROUP BY prefix
)
SELECT store, key, CAST(CASE WHEN n > 0 THEN before END AS BIGINT) AS before, CAST(after AS BIGINT) AS after
FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
WHERE n = 0 OR before <> after
