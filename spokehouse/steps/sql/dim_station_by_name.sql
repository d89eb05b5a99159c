SELECT row_number() OVER (ORDER BY min(src_row)) AS station_key,
       coalesce(start_station_name, 'Unknown') AS station_name,
       first(start_lng ORDER BY src_row) AS longitude, first(start_lat ORDER BY src_row) AS latitude
FROM stg_trips GROUP BY station_name
