WITH names AS (SELECT station_name, min(station_key) AS k FROM stored_station GROUP BY station_name)
SELECT src_row, s.k AS start_station_key, e.k AS end_station_key
FROM stg_trips
JOIN names s ON s.station_name = coalesce(start_station_name, 'Unknown')
JOIN names e ON e.station_name = coalesce(end_station_name, 'Unknown')
