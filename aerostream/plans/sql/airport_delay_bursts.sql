-- Runs of seconds in which an airport had more than five disrupted arrivals within the last hour.
WITH b AS (
    {flight_schedule_normalize}
), newest AS (
    SELECT t.airport_code, b.scheduledArrivalGMT AS s, b.arrivalGMT AS a
    FROM b JOIN (SELECT DISTINCT board_id, airport_code, fetched_at FROM airport_boards) t USING (board_id)
    WHERE b.flight IS NOT NULL AND b.scheduledArrivalGMT IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.airport_code, b.flight, b.scheduledArrivalGMT
                               ORDER BY t.fetched_at DESC, b.board_id DESC, b.position DESC) = 1
), late AS (
    SELECT airport_code, s FROM newest WHERE a = -1 OR a - s > 600
), steps AS (
    SELECT airport_code, s AS t FROM late UNION SELECT airport_code, s + 3600 FROM late
), counted AS (
    SELECT airport_code, t, (SELECT count(*) FROM late l WHERE l.airport_code = steps.airport_code AND l.s <= t AND l.s > t - 3600) AS n
    FROM steps
), runs AS (
    SELECT *, lead(t) OVER w AS until,
        row_number() OVER w - row_number() OVER (PARTITION BY airport_code, n > 5 ORDER BY t) AS run
    FROM counted WINDOW w AS (PARTITION BY airport_code ORDER BY t)
), bursts AS (
    SELECT airport_code, min(t) AS burst_start, max(until) AS burst_end, max(n) AS peak
    FROM runs WHERE n > 5 GROUP BY airport_code, run
)
SELECT *, (SELECT count(*) FROM late l WHERE l.airport_code = bursts.airport_code
           AND l.s > burst_start - 3600 AND l.s < burst_end) AS flights
FROM bursts
