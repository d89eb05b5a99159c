WITH
-- include: stored_trips
, events AS (
    SELECT *, sum(step) OVER (PARTITION BY station_code, ts::DATE ORDER BY ts) AS balance
    FROM (SELECT start_code AS station_code, started_at AS ts, -1 AS step FROM stored_trips
          UNION ALL SELECT end_code, ended_at, 1 FROM stored_trips)
    WHERE station_code IS NOT NULL AND ts IS NOT NULL
)
SELECT station_code, ts::DATE AS flow_date, count(*) FILTER (step < 0) AS departures,
       count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow,
       greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed
FROM events
GROUP BY ALL
