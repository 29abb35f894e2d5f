-- All rows of the five-second full outer join.
SELECT key, left_partition, left_offset, right_partition, right_offset, value
FROM ({window_outer_join})
