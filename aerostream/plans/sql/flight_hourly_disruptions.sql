-- Hours of day of scheduled arrival with more than five 'Late' or 'Canceled' flights.
WITH f AS (
    {schedule_file_flights}
)
SELECT CAST(hour(scheduledArrivalGMT) AS INTEGER) AS hour, count(*) AS count
FROM f
WHERE status IN ('Late', 'Canceled') AND scheduledArrivalGMT IS NOT NULL
GROUP BY 1
HAVING count(*) > 5
