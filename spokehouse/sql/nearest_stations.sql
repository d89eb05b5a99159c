-- include: located_ends
,
-- include: located_stations
,
-- dockless: the located trip ends without a code; nearest: their stations within 200 metres.
dockless AS (
    SELECT src_row, if(is_end, 'end', 'start') AS trip_end, latitude,
           [cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS point
    FROM located_ends WHERE station_code IS NULL
),
nearest AS (
    SELECT src_row, trip_end, station_code,
           2 * 6371000 * asin(least(list_distance(d.point, s.point) / 2, 1)) AS distance_m
    FROM dockless d
    JOIN located_stations s ON s.latitude BETWEEN d.latitude - 0.002 AND d.latitude + 0.002
    WHERE distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY src_row, trip_end ORDER BY distance_m, station_key) = 1
)
