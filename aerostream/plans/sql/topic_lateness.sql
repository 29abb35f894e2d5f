-- How far records lie behind the newest time before them, per topic partition.
WITH r AS (
    {archived_records}
), m AS (
    SELECT source, topic, "partition", epoch_us("timestamp") AS us, max(epoch_us("timestamp")) OVER (
        PARTITION BY source, topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM r
), l AS (
    SELECT source, topic, "partition", greatest(coalesce(newest - us, 0), 0) AS late FROM m
)
SELECT source, topic, "partition", count(*) AS records, count(*) FILTER (late > 0) AS behind,
    count(*) FILTER (late > 86400000000) AS beyond_grace, max(late) / 1e6 AS max_lateness, quantile_disc(late, 0.99) / 1e6 AS p99_lateness
FROM l GROUP BY ALL
