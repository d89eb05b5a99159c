-- appended_trips: the rows of offered that are new rides between stored or new stations.
known AS (SELECT station_code FROM stations UNION SELECT station_code FROM stored_station),
new_rides AS (
    SELECT * FROM offered ANTI JOIN stored_fact USING (ride_id)
    WHERE ride_id IS NOT NULL
      AND start_station_id IN (FROM known) AND end_station_id IN (FROM known)
    QUALIFY src_row = min(src_row) OVER (PARTITION BY ride_id)
),
appended_trips AS (
    SELECT (SELECT coalesce(max(trip_key), 0) FROM stored_fact)
               + row_number() OVER (ORDER BY src_row) AS trip_key,
           ride_id, started_at, ended_at,
           lower(member_casual) AS rider_type, lower(rideable_type) AS bike_type,
           start_station_id AS start_code, end_station_id AS end_code
    FROM new_rides
)
