WITH
-- include: stored_trips
, events AS (
    SELECT *, (sum(step) OVER (ORDER BY ts))::BIGINT AS under_way
    FROM (SELECT unnest([started_at, ended_at]) AS ts, unnest([1, -1]) AS step
          FROM stored_trips WHERE seconds > 0 AND seconds <= 86400)
)
SELECT ts::DATE AS trip_date, count(*) AS trips, max(under_way) AS peak_trips,
       first(ts ORDER BY under_way DESC, ts) AS peak_at
FROM events WHERE step = 1
GROUP BY ALL
