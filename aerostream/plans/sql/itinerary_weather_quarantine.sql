-- Itinerary and weather records set aside: values that are not JSON objects, and objects with a field that fails its type.
WITH itin AS (
    {itinerary_table}
), wx AS (
    {weather_table}
)
SELECT topic, "partition", "offset", 'not an object' AS reason FROM itinerary_records
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT 'itineraries', "partition", "offset", 'invalid field' FROM itin WHERE NOT valid
UNION ALL
SELECT topic, "partition", "offset", 'not an object' FROM weather_records
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT 'weather', "partition", "offset", 'invalid field' FROM wx WHERE NOT valid
