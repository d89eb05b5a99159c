WITH
-- include: staged_ends
SELECT row_number() OVER (ORDER BY is_end, src_row) AS station_key,
       station_code, station_name, longitude, latitude
FROM stations
