WITH
-- include: stored_keys
SELECT src_row, start_time_key, end_time_key FROM stored_keys
WHERE start_time_key IS NOT NULL AND end_time_key IS NOT NULL
