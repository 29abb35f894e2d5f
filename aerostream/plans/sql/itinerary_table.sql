-- The itinerary topic as sixteen declared columns and a validity flag.
WITH rec AS (
    SELECT "partition", "offset", value FROM itinerary_records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), t AS (
    SELECT "partition", "offset",
        json_extract_string(value, '$.flightNumber') AS "flightNumber",
        json_extract_string(value, '$.airline') AS "airline",
        json_extract_string(value, '$.departureAirport') AS "departureAirport",
        json_extract_string(value, '$.departureCity') AS "departureCity",
        json_extract_string(value, '$.departureCountry') AS "departureCountry",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.departureDateTime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(value, '$.departureDateTime') AS TIMESTAMP) END AS "departureDateTime",
        json_extract_string(value, '$.arrivalAirport') AS "arrivalAirport",
        json_extract_string(value, '$.arrivalCity') AS "arrivalCity",
        json_extract_string(value, '$.arrivalCountry') AS "arrivalCountry",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.arrivalDateTime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(value, '$.arrivalDateTime') AS TIMESTAMP) END AS "arrivalDateTime",
        json_extract_string(value, '$.aircraftModel') AS "aircraftModel",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.aircraftCapacity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.aircraftCapacity') AS INTEGER) END AS "aircraftCapacity",
        json_extract_string(value, '$.statusDescription') AS "statusDescription",
        json_extract_string(value, '$.statusReason') AS "statusReason",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.statusNewArrivalTime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(value, '$.statusNewArrivalTime') AS TIMESTAMP) END AS "statusNewArrivalTime",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.weatherId'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.weatherId') AS INTEGER) END AS "weatherId",
        json_extract_string(value, '$.flightNumber') AS "_t_flightNumber",
        json_extract_string(value, '$.airline') AS "_t_airline",
        json_extract_string(value, '$.departureAirport') AS "_t_departureAirport",
        json_extract_string(value, '$.departureCity') AS "_t_departureCity",
        json_extract_string(value, '$.departureCountry') AS "_t_departureCountry",
        json_extract_string(value, '$.departureDateTime') AS "_t_departureDateTime",
        json_extract_string(value, '$.arrivalAirport') AS "_t_arrivalAirport",
        json_extract_string(value, '$.arrivalCity') AS "_t_arrivalCity",
        json_extract_string(value, '$.arrivalCountry') AS "_t_arrivalCountry",
        json_extract_string(value, '$.arrivalDateTime') AS "_t_arrivalDateTime",
        json_extract_string(value, '$.aircraftModel') AS "_t_aircraftModel",
        json_extract_string(value, '$.aircraftCapacity') AS "_t_aircraftCapacity",
        json_extract_string(value, '$.statusDescription') AS "_t_statusDescription",
        json_extract_string(value, '$.statusReason') AS "_t_statusReason",
        json_extract_string(value, '$.statusNewArrivalTime') AS "_t_statusNewArrivalTime",
        json_extract_string(value, '$.weatherId') AS "_t_weatherId"
    FROM rec
)
SELECT "partition", "offset", "flightNumber", "airline", "departureAirport", "departureCity", "departureCountry", "departureDateTime", "arrivalAirport", "arrivalCity", "arrivalCountry", "arrivalDateTime", "aircraftModel", "aircraftCapacity", "statusDescription", "statusReason", "statusNewArrivalTime", "weatherId",
    (("_t_flightNumber" IS NULL OR "flightNumber" IS NOT NULL)
      AND ("_t_airline" IS NULL OR "airline" IS NOT NULL)
      AND ("_t_departureAirport" IS NULL OR "departureAirport" IS NOT NULL)
      AND ("_t_departureCity" IS NULL OR "departureCity" IS NOT NULL)
      AND ("_t_departureCountry" IS NULL OR "departureCountry" IS NOT NULL)
      AND ("_t_departureDateTime" IS NULL OR "departureDateTime" IS NOT NULL)
      AND ("_t_arrivalAirport" IS NULL OR "arrivalAirport" IS NOT NULL)
      AND ("_t_arrivalCity" IS NULL OR "arrivalCity" IS NOT NULL)
      AND ("_t_arrivalCountry" IS NULL OR "arrivalCountry" IS NOT NULL)
      AND ("_t_arrivalDateTime" IS NULL OR "arrivalDateTime" IS NOT NULL)
      AND ("_t_aircraftModel" IS NULL OR "aircraftModel" IS NOT NULL)
      AND ("_t_aircraftCapacity" IS NULL OR "aircraftCapacity" IS NOT NULL)
      AND ("_t_statusDescription" IS NULL OR "statusDescription" IS NOT NULL)
      AND ("_t_statusReason" IS NULL OR "statusReason" IS NOT NULL)
      AND ("_t_statusNewArrivalTime" IS NULL OR "statusNewArrivalTime" IS NOT NULL)
      AND ("_t_weatherId" IS NULL OR "weatherId" IS NOT NULL)) AS valid
FROM t
