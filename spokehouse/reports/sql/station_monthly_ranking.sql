WITH
-- include: stored_trips
, ranked AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start, start_code AS station_code,
           count(*) AS departures,
           rank() OVER (PARTITION BY month_start ORDER BY departures DESC)::INT AS place
    FROM stored_trips WHERE start_code IS NOT NULL AND started_at IS NOT NULL
    GROUP BY month_start, station_code
)
SELECT r.*, p.place AS previous_place,
       sum(r.departures) OVER (PARTITION BY r.month_start ORDER BY r.place)
           / sum(r.departures) OVER (PARTITION BY r.month_start) AS cumulative_share
FROM ranked r
LEFT JOIN ranked p ON p.station_code = r.station_code AND p.month_start = r.month_start - INTERVAL 1 MONTH
