-- The newest report of every flight over topic records, airport boards and landing files.
WITH r AS (
    {typed_flight_records}
), b AS (
    {flight_schedule_normalize}
), f AS (
    {schedule_file_flights}
), raw AS (
    {schedule_file_flights_raw}
), reports AS (
    SELECT flight, scheduledArrivalGMT, aircraft, airline, origin, status, scheduledDepartureGMT, arrivalGMT,
        'records' AS source, CAST("partition" AS BIGINT) AS source_id, "offset" AS source_position, "timestamp" AS seen
    FROM r
    UNION ALL
    SELECT b.flight, b.scheduledArrivalGMT, b.aircraft, b.airline, b.origin, b.status, b.scheduledDepartureGMT, b.arrivalGMT,
        'boards', b.board_id, b.position, t.fetched_at
    FROM b JOIN (SELECT DISTINCT board_id, fetched_at FROM airport_boards) t USING (board_id)
    UNION ALL
    SELECT f.flight, CAST(epoch(f.scheduledArrivalGMT) AS BIGINT), f.aircraft, f.airline, f.origin, f.status,
        CAST(epoch(f.scheduledDepartureGMT) AS BIGINT),
        CASE WHEN raw.arrivalGMT = 'CANCELED' THEN -1 ELSE CAST(epoch(f.arrivalGMT) AS BIGINT) END,
        'files', f.file_id, f.position, t.modified_at
    FROM f JOIN raw USING (file_id, position) JOIN schedule_files t USING (file_id)
)
SELECT * FROM reports
WHERE flight IS NOT NULL AND scheduledArrivalGMT IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight, scheduledArrivalGMT
                           ORDER BY seen DESC, source DESC, source_id DESC, source_position DESC) = 1
