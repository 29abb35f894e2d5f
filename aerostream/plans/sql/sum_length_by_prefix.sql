-- Total UTF-16 length of values per lower-cased two-code-point prefix.
-- Full Unicode lower-casing maps capital dotted I to i and a combining dot.
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM text_records WHERE value IS NOT NULL
)
SELECT lower(replace(substr(value, 1, 2), 'İ', 'i' || chr(775))) AS prefix,
    CAST(sum(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS total
FROM rec GROUP BY 1
