-- numbered_rides: each ride's first row with its stations, given the trip ends as numbered (num).
known AS (
    SELECT num, station_name FROM numbered
    WHERE station_name IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY num ORDER BY is_end, src_row) = 1
),
matched AS (SELECT src_row, is_end, known.* FROM numbered JOIN known ON known.num = numbered.num),
numbered_rides AS (
    SELECT ride_id, started_at, s.num AS start_number, s.station_name AS start_name,
           e.num AS end_number, e.station_name AS end_name
    FROM trips t
    LEFT JOIN matched s ON s.src_row = t.src_row AND NOT s.is_end
    LEFT JOIN matched e ON e.src_row = t.src_row AND e.is_end
    WHERE ride_id IS NOT NULL
    QUALIFY t.src_row = min(t.src_row) OVER (PARTITION BY ride_id)
)
