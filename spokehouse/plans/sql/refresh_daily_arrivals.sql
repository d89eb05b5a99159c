WITH latest AS (
    SELECT * FROM stg_trips WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY batch_date DESC, src_row DESC) = 1
)
SELECT ended_at::DATE AS arrival_date, end_station_id AS station_code, count(*) AS arrivals
FROM latest
WHERE ended_at IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
