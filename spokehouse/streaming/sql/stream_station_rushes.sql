WITH instants AS (
    SELECT start_station_id AS station_code, started_at AS ts, count(*) AS n,
           ts > lag(ts) OVER (PARTITION BY station_code ORDER BY ts) + INTERVAL 10 MINUTES AS after_pause
    FROM stg_trips WHERE station_code IS NOT NULL AND ts IS NOT NULL
    GROUP BY station_code, ts
),
runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_code ORDER BY ts) AS run
    FROM instants
)
SELECT station_code, min(ts) AS first_start, max(ts) AS last_start, sum(n)::BIGINT AS departures
FROM runs
GROUP BY station_code, run
HAVING departures >= 3
