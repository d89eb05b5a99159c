-- trip_ends: the start and the end of each row of trips; mentions: those that describe a station fully.
trip_ends AS (
    SELECT src_row, batch_date, false AS is_end, started_at AS ts, start_station_id AS station_code,
           start_station_name AS station_name, start_lng AS longitude, start_lat AS latitude
    FROM trips
    UNION ALL
    SELECT src_row, batch_date, true, ended_at, end_station_id, end_station_name, end_lng, end_lat
    FROM trips
),
mentions AS (
    SELECT * FROM trip_ends
    WHERE station_code IS NOT NULL AND station_name IS NOT NULL
      AND longitude IS NOT NULL AND latitude IS NOT NULL
),
stations AS (
    SELECT * FROM mentions
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY is_end, src_row) = 1
)
