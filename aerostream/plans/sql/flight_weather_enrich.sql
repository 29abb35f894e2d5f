-- Every itinerary joined with every weather report of its weather id.
WITH i AS (
    {itinerary_table}
), w AS (
    {weather_table}
)
SELECT i.flightNumber, i.airline, i.departureCity, i.departureAirport, i.arrivalCity,
    i.arrivalAirport, i.departureDateTime AS departureTime, i.statusNewArrivalTime,
    i.statusDescription, w.main AS mainWeather, w.temperature, w.humidity, w.visibility,
    w.windSpeed, w.windDegree
FROM i JOIN w ON i.weatherId = w.id
