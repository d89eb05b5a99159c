(SELECT 'time' AS dimension, time_key AS member_key FROM stored_time
 UNION ALL SELECT 'station', station_key FROM stored_station
 UNION ALL SELECT 'rider', rider_key FROM stored_rider
 UNION ALL SELECT 'bike', bike_key FROM stored_bike)
EXCEPT
SELECT unnest(['time', 'time', 'station', 'station', 'rider', 'bike']),
       unnest([start_time_key, end_time_key, start_station_key, end_station_key, rider_key, bike_key])
FROM stored_fact
