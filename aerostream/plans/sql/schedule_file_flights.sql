-- Landing-file flights with text times parsed ('T' or space); unreadable times null.
WITH r AS (
    {schedule_file_flights_raw}
)
SELECT file_id, position, flight, aircraft, airline, origin, status,
    CASE WHEN regexp_full_match(scheduledDepartureGMT, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(scheduledDepartureGMT, 'T', ' ') AS TIMESTAMP) END AS scheduledDepartureGMT,
    CASE WHEN regexp_full_match(scheduledArrivalGMT, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(scheduledArrivalGMT, 'T', ' ') AS TIMESTAMP) END AS scheduledArrivalGMT,
    CASE WHEN regexp_full_match(arrivalGMT, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(arrivalGMT, 'T', ' ') AS TIMESTAMP) END AS arrivalGMT
FROM r
