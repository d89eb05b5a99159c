WITH
-- include: stored_trips
SELECT trip_key, ride_id, started_at, ended_at, rider_type, bike_type, start_code, start_name,
       end_code, end_name, strftime(started_at, '%Y-%m') AS start_month, seconds AS duration_seconds
FROM stored_trips
WHERE has_start_time AND has_end_time AND has_rider AND has_bike
  AND start_code IS NOT NULL AND end_code IS NOT NULL
