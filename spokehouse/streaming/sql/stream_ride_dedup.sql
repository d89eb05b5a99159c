SELECT ride_id, src_row, batch_date, started_at, ended_at, start_station_id, end_station_id
FROM stg_trips WHERE ride_id IS NOT NULL
QUALIFY src_row = min(src_row) OVER (PARTITION BY ride_id)
