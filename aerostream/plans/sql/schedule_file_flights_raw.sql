-- One row per array element of every landing file, fields as written.
WITH files AS (
    SELECT file_id, content FROM schedule_files
    WHERE json_valid(content) AND json_type(content) = 'ARRAY'
), elems AS (
    SELECT file_id, content, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS i FROM files
), e AS (
    SELECT file_id, CAST(i AS INTEGER) AS position, json_extract(content, '$[' || i || ']') AS j FROM elems
)
SELECT file_id, position,
    json_extract_string(j, '$.flight') AS flight,
    json_extract_string(j, '$.aircraft') AS aircraft,
    json_extract_string(j, '$.airline') AS airline,
    json_extract_string(j, '$.origin') AS origin,
    json_extract_string(j, '$.status') AS status,
    json_extract_string(j, '$.scheduledDepartureGMT') AS scheduledDepartureGMT,
    json_extract_string(j, '$.scheduledArrivalGMT') AS scheduledArrivalGMT,
    json_extract_string(j, '$.arrivalGMT') AS arrivalGMT
FROM e
