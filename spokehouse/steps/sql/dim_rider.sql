SELECT row_number() OVER (ORDER BY min(src_row)) AS rider_key, lower(member_casual) AS rider_type
FROM stg_trips GROUP BY rider_type
