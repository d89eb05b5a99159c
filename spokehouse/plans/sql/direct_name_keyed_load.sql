WITH
-- include: csv_trips
, named AS (
    SELECT *, coalesce(start_station_name, 'Unknown') AS start_name,
           coalesce(end_station_name, 'Unknown') AS end_name
    FROM csv_trips
),
stations AS (
    SELECT start_name, start_lat AS start_latitude, start_lng AS start_longitude FROM named
    QUALIFY row_number() OVER (PARTITION BY start_name ORDER BY src_row) = 1
)
SELECT DISTINCT started_at, ended_at, member_casual AS rider_type, rideable_type AS bike_type,
       start_name, end_name, start_latitude, start_longitude
FROM named JOIN stations USING (start_name)
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
  AND member_casual IS NOT NULL AND rideable_type IS NOT NULL
  AND end_name IN (SELECT start_name FROM stations)
