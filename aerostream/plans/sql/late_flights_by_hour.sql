-- Late and cancelled flights per UTC hour of day of the scheduled arrival.
WITH f AS (
    {typed_flight_records}
)
SELECT CAST(((scheduledArrivalGMT % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
    count(*) FILTER (WHERE arrivalGMT <> -1) AS late,
    count(*) FILTER (WHERE arrivalGMT = -1) AS canceled
FROM f
WHERE scheduledArrivalGMT IS NOT NULL
  AND (arrivalGMT = -1 OR arrivalGMT - scheduledArrivalGMT > 600)
GROUP BY 1
