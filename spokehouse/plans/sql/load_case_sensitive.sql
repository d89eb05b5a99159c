WITH
-- include: staged_ends
SELECT ride_id, started_at, ended_at, member_casual AS rider_type, rideable_type AS bike_type,
       start_station_id AS start_code, end_station_id AS end_code
FROM trips
WHERE start_code IN (SELECT station_code FROM stations)
  AND end_code IN (SELECT station_code FROM stations)
  AND rider_type IS NOT DISTINCT FROM lower(rider_type)
  AND bike_type IS NOT DISTINCT FROM lower(bike_type)
QUALIFY (ride_id IS NULL OR src_row = min(src_row) OVER (PARTITION BY ride_id))
    AND src_row = min(src_row) OVER (
        PARTITION BY started_at, ended_at, rider_type, bike_type, start_code, end_code)
