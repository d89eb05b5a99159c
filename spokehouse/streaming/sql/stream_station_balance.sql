WITH latest AS (
    SELECT * FROM stg_trips WHERE ride_id IS NOT NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY ride_id)
)
SELECT station_code, count(*) FILTER (NOT is_end) AS departures, count(*) FILTER (is_end) AS arrivals,
       arrivals - departures AS balance
FROM (SELECT unnest([start_station_id, end_station_id]) AS station_code, unnest([false, true]) AS is_end
      FROM latest)
WHERE station_code IS NOT NULL
GROUP BY station_code
