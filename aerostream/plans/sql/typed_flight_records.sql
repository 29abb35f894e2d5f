-- Distinct flight records decoded to typed flights; invalid records dropped.
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM flight_records
), obj AS (
    SELECT *,
        json_extract_string(value, '$.scheduledDepartureGMT') AS sd_t,
        json_extract_string(value, '$.scheduledArrivalGMT') AS sa_t,
        json_extract_string(value, '$.arrivalGMT') AS ar_t
    FROM rec
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), num AS (
    SELECT *,
        CASE WHEN regexp_full_match(sd_t, '-?[0-9]+') THEN TRY_CAST(sd_t AS BIGINT) END AS sd,
        CASE WHEN regexp_full_match(sa_t, '-?[0-9]+') THEN TRY_CAST(sa_t AS BIGINT) END AS sa,
        CASE WHEN regexp_full_match(ar_t, '-?[0-9]+') THEN TRY_CAST(ar_t AS BIGINT) END AS ar
    FROM obj
)
SELECT "partition", "offset", "timestamp",
    json_extract_string(value, '$.flight') AS flight,
    json_extract_string(value, '$.aircraft') AS aircraft,
    json_extract_string(value, '$.airline') AS airline,
    json_extract_string(value, '$.origin') AS origin,
    json_extract_string(value, '$.status') AS status,
    sd AS scheduledDepartureGMT, sa AS scheduledArrivalGMT, ar AS arrivalGMT
FROM num
WHERE (sd_t IS NULL OR sd IS NOT NULL)
  AND (sa_t IS NULL OR sa IS NOT NULL)
  AND (ar_t IS NULL OR ar IS NOT NULL)
