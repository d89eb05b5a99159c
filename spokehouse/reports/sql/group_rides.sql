WITH rides AS (
    SELECT * FROM stg_trips WHERE ride_id IS NOT NULL
    QUALIFY src_row = min(src_row) OVER (PARTITION BY ride_id)
)
SELECT a.ride_id, count(*) AS companions, min(b.ride_id) AS first_companion
FROM rides a JOIN rides b USING (start_station_id, end_station_id)
WHERE a.ride_id <> b.ride_id
  AND abs(epoch_us(a.started_at) - epoch_us(b.started_at)) <= 60000000
  AND abs(epoch_us(a.ended_at) - epoch_us(b.ended_at)) <= 60000000
GROUP BY a.ride_id
