-- Route 0 for keys of even UTF-16 length, 1 for odd, null for a null key.
SELECT DISTINCT "partition", "offset", key,
    CAST((length(key) + length(regexp_replace(key, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) % 2 AS INTEGER) AS route
FROM text_records
