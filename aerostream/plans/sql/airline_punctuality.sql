-- Flights, late and cancelled flights and delays per airline.
WITH f AS (
    {current_flights}
), d AS (
    SELECT airline, arrivalGMT, CASE WHEN arrivalGMT <> -1 THEN arrivalGMT - scheduledArrivalGMT END AS delay FROM f
)
SELECT airline, count(*) AS flights, count(*) FILTER (delay > 600) AS late, count(*) FILTER (arrivalGMT = -1) AS canceled,
    avg(delay) AS mean_delay, quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.95) AS p95_delay
FROM d GROUP BY airline
