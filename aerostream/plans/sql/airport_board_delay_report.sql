-- Normalised board arrivals that are late or cancelled, as display strings.
WITH f AS (
    {flight_schedule_normalize}
)
SELECT board_id, position, flight, aircraft, airline, origin, status,
    strftime(make_timestamp(scheduledDepartureGMT * 1000000), '%Y-%m-%d %H:%M:%S') AS scheduledDepartureGMT,
    strftime(make_timestamp(scheduledArrivalGMT * 1000000), '%Y-%m-%d %H:%M:%S') AS scheduledArrivalGMT,
    CASE WHEN arrivalGMT = -1 THEN 'CANCELED'
         ELSE strftime(make_timestamp(arrivalGMT * 1000000), '%Y-%m-%d %H:%M:%S') END AS arrivalGMT,
    CASE WHEN arrivalGMT = -1 THEN 'CANCELED'
         ELSE printf('%02d:%02d:%02d',
                     (((arrivalGMT - scheduledArrivalGMT) % 86400 + 86400) % 86400) // 3600,
                     ((((arrivalGMT - scheduledArrivalGMT) % 86400 + 86400) % 86400) % 3600) // 60,
                     (((arrivalGMT - scheduledArrivalGMT) % 86400 + 86400) % 86400) % 60) END AS Delay
FROM f
WHERE arrivalGMT = -1 OR arrivalGMT - scheduledArrivalGMT > 600
