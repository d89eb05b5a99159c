-- stored_keys: each staged trip with the lowest stored key of each of its members, or null.
times AS (SELECT ts, min(time_key) AS k FROM stored_time GROUP BY ts),
riders AS (SELECT rider_type, min(rider_key) AS k FROM stored_rider GROUP BY rider_type),
bikes AS (SELECT bike_type, min(bike_key) AS k FROM stored_bike GROUP BY bike_type),
stored_keys AS (
    SELECT src_row, ride_id, st.k AS start_time_key, et.k AS end_time_key, r.k AS rider_key,
           s.station_key AS start_station_key, e.station_key AS end_station_key, b.k AS bike_key,
           if(s.station_key IS NULL, start_station_id, NULL) AS unmatched_start,
           if(e.station_key IS NULL, end_station_id, NULL) AS unmatched_end
    FROM stg_trips
    LEFT JOIN times st ON st.ts IS NOT DISTINCT FROM started_at
    LEFT JOIN times et ON et.ts IS NOT DISTINCT FROM ended_at
    LEFT JOIN riders r ON rider_type IS NOT DISTINCT FROM lower(member_casual)
    LEFT JOIN bikes b ON bike_type IS NOT DISTINCT FROM lower(rideable_type)
    LEFT JOIN stored_station s ON s.station_code = start_station_id
    LEFT JOIN stored_station e ON e.station_code = end_station_id
)
