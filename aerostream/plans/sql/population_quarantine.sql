-- Population records whose value is present but not exactly four bytes.
SELECT * FROM population_records WHERE value IS NOT NULL AND octet_length(value) <> 4
