-- stored_trips: every stored fact with what its keys name; has_* says whether a key resolves.
stored_trips AS (
    SELECT f.*, st.ts AS started_at, st.clock_hour AS start_hour, et.ts AS ended_at,
           (epoch_us(et.ts) - epoch_us(st.ts)) / 1e6 AS seconds, r.rider_type, b.bike_type,
           s.station_code AS start_code, s.station_name AS start_name, s.latitude AS start_latitude,
           e.station_code AS end_code, e.station_name AS end_name,
           st.time_key IS NOT NULL AS has_start_time, et.time_key IS NOT NULL AS has_end_time,
           r.rider_key IS NOT NULL AS has_rider, b.bike_key IS NOT NULL AS has_bike
    FROM stored_fact f
    LEFT JOIN stored_time st ON st.time_key = f.start_time_key
    LEFT JOIN stored_time et ON et.time_key = f.end_time_key
    LEFT JOIN stored_rider r ON r.rider_key = f.rider_key
    LEFT JOIN stored_bike b ON b.bike_key = f.bike_key
    LEFT JOIN stored_station s ON s.station_key = f.start_station_key
    LEFT JOIN stored_station e ON e.station_key = f.end_station_key
)
