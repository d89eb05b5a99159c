WITH
-- include: stored_trips
SELECT start_code AS station_code,
       row_number() OVER (PARTITION BY start_code ORDER BY count(*) DESC, start_hour)::INT AS place,
       start_hour, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY start_code) AS share
FROM stored_trips WHERE start_code IS NOT NULL AND start_hour IS NOT NULL
GROUP BY start_code, start_hour
QUALIFY place <= 3
