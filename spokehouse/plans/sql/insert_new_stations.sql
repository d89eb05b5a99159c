WITH
-- include: staged_ends
SELECT *, false AS is_new FROM stored_station
UNION ALL
SELECT (SELECT coalesce(max(station_key), 0) FROM stored_station)
           + row_number() OVER (ORDER BY is_end, src_row),
       station_code, station_name, longitude, latitude, true
FROM stations ANTI JOIN stored_station USING (station_code)
