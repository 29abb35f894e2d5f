-- Boards whose stored document does not parse as JSON, once per board.
SELECT DISTINCT board_id FROM airport_boards WHERE NOT json_valid(payload)
