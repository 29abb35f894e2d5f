-- One row per arrival element of every distinct, parseable airport board.
WITH boards AS (
    SELECT DISTINCT board_id, payload FROM airport_boards
), docs AS (
    SELECT board_id, json_extract(payload, '$.airport.pluginData.schedule.arrivals.data') AS arr
    FROM boards WHERE json_valid(payload)
), elems AS (
    SELECT board_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i
    FROM docs WHERE json_type(arr) = 'ARRAY'
), fl AS (
    SELECT board_id, CAST(i AS INTEGER) AS position, json_extract(arr, '$[' || i || '].flight') AS f
    FROM elems
)
SELECT board_id, position,
    json_extract_string(f, '$.identification.number.default') AS flight_number,
    json_extract_string(f, '$.aircraft.model.text') AS aircraft_model,
    json_extract_string(f, '$.airline.short') AS airline_short,
    json_extract_string(f, '$.airport.origin.name') AS origin_name,
    json_extract_string(f, '$.status.text') AS status_text,
    json_extract_string(f, '$.status.generic.status.text') AS generic_status,
    TRY_CAST(json_extract_string(f, '$.time.scheduled.departure') AS BIGINT) AS scheduled_departure,
    TRY_CAST(json_extract_string(f, '$.time.scheduled.arrival') AS BIGINT) AS scheduled_arrival,
    TRY_CAST(json_extract_string(f, '$.time.real.arrival') AS BIGINT) AS real_arrival,
    TRY_CAST(json_extract_string(f, '$.time.estimated.arrival') AS BIGINT) AS estimated_arrival,
    TRY_CAST(json_extract_string(f, '$.airport.destination.timezone.offset') AS BIGINT) AS tz_offset
FROM fl
