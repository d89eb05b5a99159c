WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, started_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           lower(member_casual) AS rider_type
    FROM stg_trips WHERE started_at IS NOT NULL
)
SELECT *, window_start + INTERVAL 60 MINUTES AS window_end, count(*) AS trips
FROM windows
GROUP BY ALL
