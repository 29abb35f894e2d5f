-- Every itinerary joined with the newest (highest offset) report of its weather id.
WITH i AS (
    {itinerary_table}
), w AS (
    {weather_table}
), newest AS (
    SELECT * FROM w WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1
)
SELECT i."partition", i."offset", i.flightNumber, i.airline, i.departureCity, i.departureAirport,
    i.arrivalCity, i.arrivalAirport, i.departureDateTime AS departureTime, i.statusNewArrivalTime,
    i.statusDescription, newest.main AS mainWeather, newest.temperature, newest.humidity,
    newest.visibility, newest.windSpeed, newest.windDegree
FROM i JOIN newest ON i.weatherId = newest.id
