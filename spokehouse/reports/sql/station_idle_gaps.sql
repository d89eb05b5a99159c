WITH
-- include: staged_ends
SELECT station_code, lag(ts) OVER (PARTITION BY station_code ORDER BY ts) AS idle_from,
       ts AS idle_until, (epoch_us(ts) - epoch_us(idle_from)) / 3.6e9 AS idle_hours
FROM trip_ends WHERE station_code IS NOT NULL AND ts IS NOT NULL
QUALIFY ts > idle_from + INTERVAL 72 HOURS
