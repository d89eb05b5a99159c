WITH
-- include: stored_trips
, departures AS (
    SELECT start_station_key AS station, started_at AS ts, min(trip_key) AS next_trip_key
    FROM stored_trips WHERE station IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT trip_key, next_trip_key, (epoch_us(ts) - epoch_us(ended_at)) / 1e6 AS wait_seconds
FROM (FROM stored_trips WHERE end_station_key IS NOT NULL AND ended_at IS NOT NULL)
ASOF LEFT JOIN departures ON end_station_key = station AND ended_at < ts
