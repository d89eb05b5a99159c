WITH
-- include: staged_ends
, withdrawn AS (SELECT DISTINCT batch_date FROM trips ORDER BY batch_date LIMIT 1 OFFSET 1),
candidates AS (
    SELECT *, min(batch_date) OVER (PARTITION BY ride_id) AS first_date FROM trips
    WHERE ride_id IS NOT NULL
      AND start_station_id IN (SELECT station_code FROM stations)
      AND end_station_id IN (SELECT station_code FROM stations)
)
SELECT ride_id, batch_date, started_at, ended_at,
       lower(member_casual) AS rider_type, lower(rideable_type) AS bike_type,
       start_station_id AS start_code, end_station_id AS end_code,
       batch_date > first_date AS restored
FROM candidates ANTI JOIN withdrawn USING (batch_date)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY batch_date, src_row) = 1
