-- Distinct records and offset range per topic partition of the flight topic.
SELECT topic, "partition", count(DISTINCT "offset") AS records,
    min("offset") AS first_offset, max("offset") AS last_offset
FROM flight_records GROUP BY topic, "partition"
