SELECT start_station_id AS station_code, date_trunc('hour', started_at) AS hour_start, station_name,
       count(*) AS departures, count(*) FILTER (lower(member_casual) = 'casual') AS casual_departures
FROM stg_trips LEFT JOIN stored_station s ON s.station_code = start_station_id
WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY ALL
