-- located_stations: those with a usable position, also as a point on the unit sphere. Two such
-- points lie 2 * 6371000 * asin(list_distance(a, b) / 2) metres apart.
located_stations AS (
    SELECT *, [cos(radians(latitude)) * cos(radians(longitude)),
               cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS point
    FROM stored_station
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)
