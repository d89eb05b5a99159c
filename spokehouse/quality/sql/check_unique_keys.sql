WITH keyed AS (
    SELECT 'stored_fact' AS table_name, trip_key AS row_key, ride_id AS txt FROM stored_fact
    UNION ALL SELECT 'stored_time', time_key, ts::VARCHAR FROM stored_time
    UNION ALL SELECT 'stored_station', station_key, station_name FROM stored_station
    UNION ALL SELECT 'stored_rider', rider_key, rider_type FROM stored_rider
    UNION ALL SELECT 'stored_bike', bike_key, bike_type FROM stored_bike
)
SELECT table_name, row_key, min(row_key) OVER same AS first_key, count(*) OVER same AS occurrences
FROM keyed
WHERE txt IS NOT NULL
WINDOW same AS (PARTITION BY table_name, txt)
QUALIFY occurrences > 1
