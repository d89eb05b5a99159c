WITH
-- include: located_ends
SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lng,
       hour(ts)::INT AS clock_hour, count(*) FILTER (NOT is_end) AS departures,
       count(*) FILTER (is_end) AS arrivals
FROM located_ends WHERE ts IS NOT NULL
GROUP BY ALL
