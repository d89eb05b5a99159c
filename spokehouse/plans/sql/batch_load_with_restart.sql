WITH
-- include: staged_ends
, opened AS (SELECT station_code, min(batch_date) AS since FROM mentions GROUP BY ALL),
facts AS (
    SELECT batch_date FROM trips
    JOIN opened s ON s.station_code = start_station_id AND s.since <= batch_date
    JOIN opened e ON e.station_code = end_station_id AND e.since <= batch_date
    QUALIFY (ride_id IS NULL OR row_number() OVER (PARTITION BY ride_id ORDER BY batch_date, src_row) = 1)
        AND row_number() OVER (
            PARTITION BY started_at, ended_at, start_station_id, end_station_id,
                         lower(member_casual), lower(rideable_type)
            ORDER BY batch_date, src_row) = 1
),
added AS (
    SELECT 'row' AS kind, batch_date FROM trips
    UNION ALL SELECT 'rider', min(batch_date) FROM trips GROUP BY lower(member_casual)
    UNION ALL SELECT 'bike', min(batch_date) FROM trips GROUP BY lower(rideable_type)
    UNION ALL SELECT 'time', min(batch_date) FROM trip_ends GROUP BY ts
    UNION ALL SELECT 'station', since FROM opened
    UNION ALL SELECT 'fact', batch_date FROM facts
)
SELECT batch_date,
       count(*) FILTER (kind = 'row') AS staged_rows,
       count(*) FILTER (kind = 'rider') AS new_riders,
       count(*) FILTER (kind = 'bike') AS new_bikes,
       count(*) FILTER (kind = 'time') AS new_times,
       count(*) FILTER (kind = 'station') AS new_stations,
       count(*) FILTER (kind = 'fact') AS new_facts,
       (sum(new_facts) OVER (ORDER BY batch_date))::BIGINT AS total_facts
FROM added
GROUP BY batch_date
