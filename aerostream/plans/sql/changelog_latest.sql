-- Last changelog message per key: the newest value, null for a deleted key.
SELECT key, value FROM text_records WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
