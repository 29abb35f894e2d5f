-- Strict decoding of message payloads into (message, version, status).
WITH rec AS (
    SELECT "partition", "offset", decode(value) AS v FROM message_records
), obj AS (
    SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj
    FROM rec
), chk AS (
    SELECT *, CASE WHEN is_obj THEN
            list_has_all(['message', 'version'], json_keys(v))
            AND coalesce(json_type(v, '$.message') NOT IN ('OBJECT', 'ARRAY'), true)
            AND coalesce(json_type(v, '$.version') NOT IN ('OBJECT', 'ARRAY'), true)
        ELSE false END AS ok
    FROM obj
)
SELECT "partition", "offset",
    CASE WHEN ok THEN json_extract_string(v, '$.message') END AS message,
    CASE WHEN ok THEN json_extract_string(v, '$.version') END AS version,
    CASE WHEN v IS NULL THEN 'null' WHEN ok THEN 'ok' ELSE 'error' END AS status
FROM chk
