-- Sessions of each key's distinct records, parted by more than 30 minutes.
WITH r AS (
    SELECT DISTINCT topic, partition, "offset", key, value IS NULL AS gone, timestamp FROM text_records WHERE key IS NOT NULL
), s AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY key ORDER BY timestamp, "offset", partition, topic) > INTERVAL 30 MINUTES, true) AS first FROM r
), n AS (
    SELECT *, sum(CAST(first AS INT)) OVER (PARTITION BY key ORDER BY timestamp, "offset", partition, topic ROWS UNBOUNDED PRECEDING) AS number FROM s
)
SELECT key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS records, count(*) FILTER (gone) AS deletes
FROM n GROUP BY key, number
