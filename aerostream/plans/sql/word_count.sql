-- Lower-cased words split on runs outside [A-Za-z0-9_], with the Java split edge rule.
-- Full Unicode lower-casing maps capital dotted I to i and a combining dot.
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", lower(replace(value, 'İ', 'i' || chr(775))) AS v FROM text_records WHERE value IS NOT NULL
), toks AS (
    SELECT CASE WHEN v = '' THEN ['']
                WHEN regexp_replace(v, '\W+$', '') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(v, '\W+$', ''), '\W+') END AS words
    FROM rec
)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
