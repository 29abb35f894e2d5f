-- Full outer join of left and right records of equal keys within five seconds either way.
WITH rec AS (
    SELECT * FROM paired_records WHERE key IS NOT NULL AND value IS NOT NULL
), l AS (SELECT * FROM rec WHERE topic = 'left'), r AS (SELECT * FROM rec WHERE topic = 'right')
SELECT coalesce(l.key, r.key) AS key,
    l."partition" AS left_partition, l."offset" AS left_offset,
    r."partition" AS right_partition, r."offset" AS right_offset,
    'left=' || coalesce(l.value, 'null') || ', right=' || coalesce(r.value, 'null') AS value,
    l."timestamp" AS left_ts, r."timestamp" AS right_ts
FROM l FULL OUTER JOIN r
  ON l.key = r.key
 AND r."timestamp" BETWEEN l."timestamp" - INTERVAL 5 SECOND AND l."timestamp" + INTERVAL 5 SECOND
