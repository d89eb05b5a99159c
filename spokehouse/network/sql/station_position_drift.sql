WITH
-- include: located_ends
,
-- include: located_stations
, observed AS (
    SELECT station_code, count(*) AS mentions, median(latitude) AS median_lat, median(longitude) AS median_lng
    FROM located_ends WHERE station_code IS NOT NULL
    GROUP BY ALL
)
SELECT observed.*,
       list_distance(point, [cos(radians(median_lat)) * cos(radians(median_lng)),
                             cos(radians(median_lat)) * sin(radians(median_lng)), sin(radians(median_lat))])
           > 2 * sin(50 / (2 * 6371000)) AS moved
FROM observed LEFT JOIN located_stations USING (station_code)
