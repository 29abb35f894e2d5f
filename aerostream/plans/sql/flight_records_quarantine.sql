-- Distinct flight records that give no typed row: null, not an object, or a time that is not a whole number.
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM flight_records
), good AS (
    {typed_flight_records}
)
SELECT "partition", "offset", "timestamp", value FROM rec
WHERE ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM good)
