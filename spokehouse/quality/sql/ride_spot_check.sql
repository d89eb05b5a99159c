WITH
-- include: stored_trips
SELECT * FROM (
    SELECT 'fact' AS found_in, trip_key AS row_key, ride_id, started_at, ended_at, start_code, end_code
    FROM stored_trips
    UNION ALL
    SELECT 'staging', src_row, ride_id, started_at, ended_at, start_station_id, end_station_id
    FROM stg_trips
)
WHERE ride_id IN ('7A10C4E92B5D3F68', 'D05E8B3176A9C2F4', '2F9C61D7E0B84A35')
