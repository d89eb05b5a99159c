SELECT trip_key, column_name, ride_id, missing_key
FROM stored_fact UNPIVOT (missing_key FOR column_name IN (COLUMNS(* EXCLUDE (trip_key, ride_id))))
WHERE CASE WHEN column_name LIKE '%time%' THEN missing_key NOT IN (SELECT time_key FROM stored_time)
           WHEN column_name LIKE '%station%' THEN missing_key NOT IN (SELECT station_key FROM stored_station)
           WHEN column_name = 'rider_key' THEN missing_key NOT IN (SELECT rider_key FROM stored_rider)
           ELSE missing_key NOT IN (SELECT bike_key FROM stored_bike)
      END
