-- Largest offset plus one per topic partition of the text topic.
SELECT topic, "partition", max("offset") + 1 AS next_offset FROM text_records GROUP BY topic, "partition"
