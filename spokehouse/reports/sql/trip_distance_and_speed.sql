WITH
-- include: stored_trips
,
-- include: located_stations
SELECT rider_type, bike_type, count(*) AS trips,
       sum(2 * 6371 * asin(list_distance(s.point, e.point) / 2)) AS total_km,
       total_km / trips AS mean_km, total_km / (sum(seconds) / 3600) AS speed_kmh
FROM stored_trips
JOIN located_stations s ON s.station_key = start_station_key
JOIN located_stations e ON e.station_key = end_station_key
WHERE has_rider AND has_bike AND start_station_key <> end_station_key AND seconds BETWEEN 60 AND 86400
GROUP BY rider_type, bike_type
