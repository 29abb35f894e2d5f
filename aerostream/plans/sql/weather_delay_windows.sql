-- Flights and delays per hour of departure and newest reported weather.
WITH i AS (
    {itinerary_table}
), j AS (
    {flight_weather_enrich_latest}
), d AS (
    SELECT date_trunc('hour', i.departureDateTime) AS window_start, j.mainWeather,
        CAST(epoch(i.statusNewArrivalTime) - epoch(i.arrivalDateTime) AS BIGINT) AS delay
    FROM i JOIN j USING ("partition", "offset") WHERE i.departureDateTime IS NOT NULL
)
SELECT window_start, mainWeather, count(*) AS flights, count(*) FILTER (delay > 600) AS delayed, avg(delay) AS mean_delay
FROM d GROUP BY ALL
