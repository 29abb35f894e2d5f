-- Airport board arrivals as epoch flights, destination offset added.
WITH a AS (
    {board_arrivals}
), chosen AS (
    SELECT *, CASE WHEN generic_status = 'canceled' THEN NULL
                   WHEN generic_status = 'landed' THEN real_arrival
                   ELSE estimated_arrival END AS arr
    FROM a
)
SELECT board_id, position, flight_number AS flight, aircraft_model AS aircraft,
    airline_short AS airline, origin_name AS origin, status_text AS status,
    scheduled_departure + tz_offset AS scheduledDepartureGMT,
    scheduled_arrival + tz_offset AS scheduledArrivalGMT,
    CASE WHEN arr IS NULL OR arr = 0 THEN -1 ELSE arr + tz_offset END AS arrivalGMT
FROM chosen
