WITH
-- include: nearest_stations
SELECT src_row, trip_end, station_code, distance_m
FROM dockless LEFT JOIN nearest USING (src_row, trip_end)
