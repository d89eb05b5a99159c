WITH
-- include: stored_keys
SELECT src_row, rider_key, bike_key FROM stored_keys
WHERE rider_key IS NOT NULL AND bike_key IS NOT NULL
