WITH
-- include: nearest_stations
, offered AS (
    SELECT t.* REPLACE (coalesce(start_station_id, s.station_code) AS start_station_id,
                        coalesce(end_station_id, e.station_code) AS end_station_id)
    FROM trips t
    LEFT JOIN nearest s ON s.src_row = t.src_row AND s.trip_end = 'start'
    LEFT JOIN nearest e ON e.src_row = t.src_row AND e.trip_end = 'end'
),
-- include: appended_trips
SELECT * FROM appended_trips
