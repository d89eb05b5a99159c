WITH
-- include: staged_ends
, loaded AS (
    SELECT t.src_row, ride_id, started_at, ended_at,
           lower(member_casual) AS rider_type, lower(rideable_type) AS bike_type,
           s.station_code AS start_code, e.station_code AS end_code
    FROM trips t
    LEFT JOIN stations s ON s.station_code = start_station_id
    LEFT JOIN stations e ON e.station_code = end_station_id
    QUALIFY t.src_row = if(
        ride_id IS NOT NULL,
        min(t.src_row) OVER (PARTITION BY ride_id),
        min(t.src_row) OVER (
            PARTITION BY ride_id, started_at, ended_at, rider_type, bike_type, start_code, end_code))
)
SELECT row_number() OVER (ORDER BY src_row) AS trip_key, * EXCLUDE (src_row) FROM loaded
