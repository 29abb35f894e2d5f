-- Rows per day in the three tables of each day's release.
WITH current_flights AS (
    {current_flights}
), flights AS (
    SELECT CAST(to_timestamp(scheduledArrivalGMT) AT TIME ZONE 'UTC' AS DATE) AS day, airline,
        coalesce(arrivalGMT = -1 OR arrivalGMT - scheduledArrivalGMT > 600, false) AS disrupted
    FROM current_flights
)
SELECT day, 'flights' AS table_name, count(*) AS rows FROM flights GROUP BY day
UNION ALL SELECT day, 'disrupted', count(*) FILTER (disrupted) FROM flights GROUP BY day
UNION ALL SELECT day, 'airlines', count(DISTINCT airline) + max(CAST(airline IS NULL AS INT)) FROM flights GROUP BY day
