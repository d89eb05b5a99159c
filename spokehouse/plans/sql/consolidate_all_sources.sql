WITH
-- include: csv_trips
, keyless AS (
    SELECT * REPLACE (if(isnan(start_lat), NULL, start_lat) AS start_lat,
                      if(isnan(start_lng), NULL, start_lng) AS start_lng,
                      if(isnan(end_lat), NULL, end_lat) AS end_lat,
                      if(isnan(end_lng), NULL, end_lng) AS end_lng)
    FROM flat_trips
),
-- include: ordered_trips
, trips AS (
    SELECT 1 AS load_no, 'flat_trips' AS source_table, * FROM ordered_trips
    UNION ALL BY NAME SELECT 2 AS load_no, 'stg_trips' AS source_table, * FROM stg_trips
    UNION ALL BY NAME
    SELECT 3 AS load_no, 'trip_csv' AS source_table, * FROM csv_trips WHERE defect IS NULL
),
opened AS (
    SELECT station_code, min(load_no) AS since FROM (
        SELECT station_code, 0 AS load_no FROM stored_station
        UNION ALL SELECT start_station_id, load_no FROM trips
        WHERE start_station_name IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
        UNION ALL SELECT end_station_id, load_no FROM trips
        WHERE end_station_name IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
    )
    GROUP BY station_code
),
new_rides AS (
    SELECT t.* FROM trips t
    JOIN opened s ON s.station_code = start_station_id AND s.since <= load_no
    JOIN opened e ON e.station_code = end_station_id AND e.since <= load_no
    ANTI JOIN stored_fact USING (ride_id)
    WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY load_no, src_row) = 1
)
SELECT (SELECT coalesce(max(trip_key), 0) FROM stored_fact)
           + row_number() OVER (ORDER BY load_no, src_row) AS trip_key,
       source_table, ride_id, started_at, ended_at,
       lower(member_casual) AS rider_type, lower(rideable_type) AS bike_type,
       start_station_id AS start_code, end_station_id AS end_code
FROM new_rides
