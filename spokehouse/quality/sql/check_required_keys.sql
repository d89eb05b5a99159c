WITH gaps AS (
    SELECT column_name, trip_key
    FROM stored_fact UNPIVOT INCLUDE NULLS (k FOR column_name IN (COLUMNS(* EXCLUDE (trip_key, ride_id))))
    WHERE k IS NULL
)
SELECT column_name, count(trip_key) AS null_rows, (SELECT count(*) FROM stored_fact) AS total_rows,
       min(trip_key) AS first_trip_key, null_rows = 0 AS passed
FROM (SELECT unnest(['start_time_key', 'end_time_key', 'rider_key', 'start_station_key',
                     'end_station_key', 'bike_key']) AS column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY column_name
