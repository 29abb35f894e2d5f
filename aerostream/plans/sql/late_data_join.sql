-- All rows of the five-second full outer join, with the times of both records.
SELECT key, left_partition, left_offset, right_partition, right_offset, left_ts, right_ts, value
FROM ({window_outer_join})
