WITH
-- include: stored_trips
SELECT grouping(start_month, rider_type, bike_type)::INT AS rolled_up, start_month, rider_type,
       bike_type, count(*) AS trips, count(DISTINCT start_station_key) AS start_stations
FROM (SELECT *, strftime(started_at, '%Y-%m') AS start_month FROM stored_trips)
WHERE has_start_time AND has_rider AND has_bike
GROUP BY CUBE (start_month, rider_type, bike_type)
HAVING count(*) > 0
