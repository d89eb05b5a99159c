WITH
-- include: located_stations
, counted AS (
    SELECT station_code, point, count(trip_key) AS departures
    FROM located_stations LEFT JOIN stored_fact ON start_station_key = station_key
    GROUP BY ALL
)
SELECT a.station_code, a.departures, count(*) - 1 AS neighbours,
       sum(b.departures)::BIGINT - a.departures AS neighbour_departures,
       a.departures / nullif(sum(b.departures), 0) AS local_share
FROM counted a JOIN counted b ON list_distance(a.point, b.point) <= 2 * sin(500 / (2 * 6371000))
GROUP BY a.station_code, a.departures
