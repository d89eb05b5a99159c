WITH keyed AS (
    SELECT trip_key,
           [start_time_key, end_time_key, rider_key, start_station_key, end_station_key, bike_key] AS six
    FROM stored_fact
)
SELECT trip_key, 'repeated' AS problem, min(trip_key) OVER (PARTITION BY six) AS first_trip_key,
       count(*) OVER (PARTITION BY six) AS group_size
FROM keyed WHERE list_count(six) = 6
QUALIFY group_size > 1
UNION ALL
SELECT trip_key, 'null_key', NULL, NULL FROM keyed WHERE list_count(six) < 6
