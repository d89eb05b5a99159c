WITH
-- include: stored_trips
, daily AS (
    SELECT start_code AS station_code, started_at::DATE AS trip_date, count(*) AS departures
    FROM stored_trips WHERE start_code IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, coalesce(sum(p.departures), 0)::BIGINT AS prior_departures
FROM daily d
LEFT JOIN daily p ON p.station_code = d.station_code AND d.trip_date - p.trip_date BETWEEN 1 AND 28
WHERE d.departures >= 5 AND d.trip_date >= (SELECT min(trip_date) + 28 FROM daily)
GROUP BY ALL
HAVING 28 * d.departures > 3 * prior_departures
