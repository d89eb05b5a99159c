WITH
-- include: staged_ends
SELECT m.station_code, m.station_name, m.longitude, m.latitude, count(*) AS mentions,
       bool_or(m.src_row = s.src_row AND m.is_end = s.is_end) AS is_first
FROM mentions m JOIN stations s USING (station_code)
GROUP BY ALL
