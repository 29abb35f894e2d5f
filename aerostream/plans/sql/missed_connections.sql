-- Onward flights of every delayed flight, and those that leave before its passengers can change.
WITH i AS (
    {itinerary_table}
)
SELECT a."partition", a."offset", a.flightNumber, a.arrivalAirport, a.arrivalDateTime, a.statusNewArrivalTime,
    count(b."offset") AS connections,
    count(b."offset") FILTER (b.departureDateTime < a.statusNewArrivalTime + INTERVAL 45 MINUTE) AS missed
FROM i a LEFT JOIN i b ON b.departureAirport = a.arrivalAirport
    AND b.departureDateTime BETWEEN a.arrivalDateTime + INTERVAL 45 MINUTE AND a.arrivalDateTime + INTERVAL 4 HOUR
    AND (a."partition", a."offset") <> (b."partition", b."offset")
WHERE a.statusNewArrivalTime > a.arrivalDateTime + INTERVAL 600 SECOND
GROUP BY ALL
