-- Delay in fractional minutes per landing-file flight; delay_minute only when positive.
WITH f AS (
    {schedule_file_flights}
), d AS (
    SELECT file_id, position, flight, status,
        CAST((epoch(arrivalGMT) - epoch(scheduledArrivalGMT)) / 60.0 AS DOUBLE) AS delay
    FROM f
)
SELECT file_id, position, flight, status, delay,
    CASE WHEN delay > 0 THEN delay END AS delay_minute
FROM d
