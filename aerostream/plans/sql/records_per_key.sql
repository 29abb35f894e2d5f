-- Distinct records per non-null key, deletes included.
SELECT key, count(*) AS count
FROM (SELECT DISTINCT key, topic, "partition", "offset" FROM text_records WHERE key IS NOT NULL)
GROUP BY key
