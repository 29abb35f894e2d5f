-- Upper-cased words of the lines whose upper-cased text contains FILTER.
-- Full Unicode upper-casing expands sharp s and ligatures (ß -> SS, ﬁ -> FI).
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", upper(replace(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST'), 'ŉ', 'ʼN')) AS v FROM text_records
    WHERE value IS NOT NULL AND contains(upper(replace(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST'), 'ŉ', 'ʼN')), 'FILTER')
), toks AS (
    SELECT CASE WHEN v = '' THEN ['']
                WHEN regexp_replace(v, '\W+$', '') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(v, '\W+$', ''), '\W+') END AS words
    FROM rec
)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
