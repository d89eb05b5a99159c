WITH
-- include: stored_trips
, counted AS (SELECT rider_type, started_at FROM stored_trips WHERE has_rider AND started_at IS NOT NULL),
period AS (
    SELECT unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY)) AS d
    FROM counted
),
slots AS (
    SELECT rider_type, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS start_hour
    FROM (SELECT rider_type, unnest(range(168)) AS slot FROM (SELECT DISTINCT rider_type FROM counted))
)
SELECT s.rider_type, iso_weekday, start_hour, count(started_at) AS trips,
       count(started_at) / (SELECT nullif(count(*), 0) FROM period WHERE isodow(d) = iso_weekday)
           AS mean_trips
FROM slots s
LEFT JOIN counted c ON c.rider_type IS NOT DISTINCT FROM s.rider_type
    AND isodow(started_at) = iso_weekday AND hour(started_at) = start_hour
GROUP BY s.rider_type, iso_weekday, start_hour
