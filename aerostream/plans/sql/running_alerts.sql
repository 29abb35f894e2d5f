-- One alert per arrival beyond the fifth in its hour of day: counts 6..n.
WITH f AS (
    {schedule_file_flights}
), c AS (
    SELECT CAST(hour(arrivalGMT) AS INTEGER) AS hour, count(*) AS n
    FROM f WHERE arrivalGMT IS NOT NULL GROUP BY 1
)
SELECT hour, CAST(k AS BIGINT) AS count, printf('Alert: %d flights delayed in hour %d', k, hour) AS message
FROM c, range(6, n + 1) AS r(k)
