WITH
-- include: stored_trips
, weekly AS (
    SELECT date_trunc('week', started_at)::DATE AS week_start, rider_type,
           isoyear(started_at)::INT AS iso_year, week(started_at)::INT AS iso_week, count(*) AS trips
    FROM stored_trips WHERE has_rider AND started_at IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(p.trips, 0) AS previous_trips, (w.trips - p.trips) / p.trips AS growth,
       (sum(w.trips) OVER (PARTITION BY w.rider_type ORDER BY w.week_start))::BIGINT AS running_trips
FROM weekly w
LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.rider_type IS NOT DISTINCT FROM w.rider_type
