WITH
-- include: stored_keys
SELECT src_row, start_station_key, end_station_key FROM stored_keys
WHERE start_station_key IS NOT NULL AND end_station_key IS NOT NULL
