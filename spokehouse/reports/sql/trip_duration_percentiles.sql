WITH
-- include: stored_trips
, sorted AS (
    SELECT rider_type, bike_type, count(*) AS trips, list(seconds ORDER BY seconds) AS durations
    FROM stored_trips WHERE has_rider AND has_bike AND seconds > 0
    GROUP BY ALL
)
SELECT rider_type, bike_type, trips, list_avg(durations) AS mean_seconds,
       durations[(trips * 50 + 99) // 100] AS p50_seconds,
       durations[(trips * 90 + 99) // 100] AS p90_seconds,
       durations[(trips * 99 + 99) // 100] AS p99_seconds,
       durations[trips] AS max_seconds
FROM sorted
