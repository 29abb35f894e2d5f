-- Newest joined text per key: by the later time, then left offset, then right offset.
SELECT key, arg_max(value, (greatest(left_ts, right_ts), coalesce(left_offset, -1), coalesce(right_offset, -1))) AS value
FROM ({window_outer_join})
GROUP BY key
