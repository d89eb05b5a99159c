WITH
-- include: stored_trips
SELECT start_hour, start_name AS start_station, count(*) AS trips
FROM stored_trips WHERE has_start_time AND start_code IS NOT NULL
GROUP BY ALL
ORDER BY trips DESC, start_hour NULLS LAST, start_station NULLS LAST
LIMIT 10
