-- Every archived record once, numbered without gaps within its partition.
WITH r AS (
    {archived_records}
)
SELECT source, topic, "partition", "offset" AS source_offset,
    row_number() OVER (PARTITION BY source, topic, "partition" ORDER BY "offset") - 1 AS target_offset, key, value, "timestamp"
FROM r
