SELECT row_number() OVER (ORDER BY min(src_row)) AS bike_key, lower(rideable_type) AS bike_type
FROM stg_trips GROUP BY bike_type
