-- The weather topic as eleven declared columns and a validity flag.
WITH rec AS (
    SELECT "partition", "offset", value FROM weather_records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), t AS (
    SELECT "partition", "offset",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.id') AS INTEGER) END AS "id",
        json_extract_string(value, '$.main') AS "main",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.sunrise'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(value, '$.sunrise') AS TIMESTAMP) END AS "sunrise",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.sunset'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(value, '$.sunset') AS TIMESTAMP) END AS "sunset",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.temperature'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(json_extract_string(value, '$.temperature') AS FLOAT) END AS "temperature",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.perceivedTemperature'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(json_extract_string(value, '$.perceivedTemperature') AS FLOAT) END AS "perceivedTemperature",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.pressure'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(json_extract_string(value, '$.pressure') AS FLOAT) END AS "pressure",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.humidity'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(json_extract_string(value, '$.humidity') AS FLOAT) END AS "humidity",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.visibility'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(json_extract_string(value, '$.visibility') AS FLOAT) END AS "visibility",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.windSpeed'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(json_extract_string(value, '$.windSpeed') AS FLOAT) END AS "windSpeed",
        CASE WHEN regexp_full_match(json_extract_string(value, '$.windDegree'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(json_extract_string(value, '$.windDegree') AS FLOAT) END AS "windDegree",
        json_extract_string(value, '$.id') AS "_t_id",
        json_extract_string(value, '$.main') AS "_t_main",
        json_extract_string(value, '$.sunrise') AS "_t_sunrise",
        json_extract_string(value, '$.sunset') AS "_t_sunset",
        json_extract_string(value, '$.temperature') AS "_t_temperature",
        json_extract_string(value, '$.perceivedTemperature') AS "_t_perceivedTemperature",
        json_extract_string(value, '$.pressure') AS "_t_pressure",
        json_extract_string(value, '$.humidity') AS "_t_humidity",
        json_extract_string(value, '$.visibility') AS "_t_visibility",
        json_extract_string(value, '$.windSpeed') AS "_t_windSpeed",
        json_extract_string(value, '$.windDegree') AS "_t_windDegree"
    FROM rec
)
SELECT "partition", "offset", "id", "main", "sunrise", "sunset", "temperature", "perceivedTemperature", "pressure", "humidity", "visibility", "windSpeed", "windDegree",
    (("_t_id" IS NULL OR "id" IS NOT NULL)
      AND ("_t_main" IS NULL OR "main" IS NOT NULL)
      AND ("_t_sunrise" IS NULL OR "sunrise" IS NOT NULL)
      AND ("_t_sunset" IS NULL OR "sunset" IS NOT NULL)
      AND ("_t_temperature" IS NULL OR "temperature" IS NOT NULL)
      AND ("_t_perceivedTemperature" IS NULL OR "perceivedTemperature" IS NOT NULL)
      AND ("_t_pressure" IS NULL OR "pressure" IS NOT NULL)
      AND ("_t_humidity" IS NULL OR "humidity" IS NOT NULL)
      AND ("_t_visibility" IS NULL OR "visibility" IS NOT NULL)
      AND ("_t_windSpeed" IS NULL OR "windSpeed" IS NOT NULL)
      AND ("_t_windDegree" IS NULL OR "windDegree" IS NOT NULL)) AS valid
FROM t
