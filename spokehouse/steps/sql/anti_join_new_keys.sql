WITH
-- include: staged_ends
SELECT station_code, count(*) AS mentions,
       station_code IN (SELECT station_code FROM stations) AS is_described
FROM trip_ends ANTI JOIN stored_station USING (station_code)
WHERE station_code IS NOT NULL
GROUP BY station_code
