-- The distinct records of all archived topics, keys and values as bytes.
SELECT DISTINCT 'text_records' AS source, topic, "partition", "offset", encode(key) AS key, encode(value) AS value, "timestamp" FROM text_records
UNION ALL SELECT DISTINCT 'flight_records', topic, "partition", "offset", encode(key), encode(value), "timestamp" FROM flight_records
UNION ALL SELECT DISTINCT 'itinerary_records', topic, "partition", "offset", encode(key), encode(value), "timestamp" FROM itinerary_records
UNION ALL SELECT DISTINCT 'weather_records', topic, "partition", "offset", encode(key), encode(value), "timestamp" FROM weather_records
UNION ALL SELECT DISTINCT 'paired_records', topic, "partition", "offset", encode(key), encode(value), "timestamp" FROM paired_records
UNION ALL SELECT DISTINCT 'population_records', topic, "partition", "offset", encode(key), value, "timestamp" FROM population_records
UNION ALL SELECT DISTINCT 'message_records', topic, "partition", "offset", encode(key), value, "timestamp" FROM message_records
