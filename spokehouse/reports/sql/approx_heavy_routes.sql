SELECT start_station_id AS start_code, end_station_id AS end_code, count(*) AS estimated_trips,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM stg_trips WHERE start_code IS NOT NULL AND end_code IS NOT NULL
GROUP BY start_code, end_code
QUALIFY estimated_trips * 1000 >= total_trips
