-- candidates: the rows of trips between two known stations; facts: those that repeat no earlier one.
candidates AS (
    SELECT t.src_row, ride_id, started_at, ended_at,
           lower(member_casual) AS rider_type, lower(rideable_type) AS bike_type,
           s.station_code AS start_code, s.station_name AS start_name,
           e.station_code AS end_code, e.station_name AS end_name,
           CASE WHEN ride_id IS NOT NULL AND t.src_row > min(t.src_row) OVER (PARTITION BY ride_id)
                    THEN 'repeated_ride'
                WHEN t.src_row > min(t.src_row) OVER (
                    PARTITION BY started_at, ended_at, rider_type, bike_type, start_code, end_code)
                    THEN 'repeated_keys'
                ELSE 'loaded'
           END AS outcome
    FROM trips t
    JOIN stations s ON s.station_code = start_station_id
    JOIN stations e ON e.station_code = end_station_id
),
facts AS (SELECT * EXCLUDE (src_row, outcome) FROM candidates WHERE outcome = 'loaded')
