WITH times AS (SELECT time_key AS k, min(time_key) OVER (PARTITION BY ts) AS survivor FROM stored_time),
riders AS (SELECT rider_key AS k, min(rider_key) OVER (PARTITION BY rider_type) AS survivor FROM stored_rider),
bikes AS (SELECT bike_key AS k, min(bike_key) OVER (PARTITION BY bike_type) AS survivor FROM stored_bike)
SELECT trip_key,
       coalesce(s.survivor, f.start_time_key) AS start_time_key,
       coalesce(e.survivor, f.end_time_key) AS end_time_key,
       coalesce(r.survivor, f.rider_key) AS rider_key,
       coalesce(b.survivor, f.bike_key) AS bike_key,
       (s.k <> s.survivor OR e.k <> e.survivor OR r.k <> r.survivor OR b.k <> b.survivor) IS TRUE AS changed
FROM stored_fact f
LEFT JOIN times s ON s.k = f.start_time_key
LEFT JOIN times e ON e.k = f.end_time_key
LEFT JOIN riders r ON r.k = f.rider_key
LEFT JOIN bikes b ON b.k = f.bike_key
