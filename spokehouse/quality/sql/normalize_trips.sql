SELECT src_row, lower(member_casual) AS rider_type, lower(rideable_type) AS bike_type,
       coalesce(start_station_name, 'Unknown') AS start_name,
       coalesce(end_station_name, 'Unknown') AS end_name,
       day(started_at)::INT AS cal_day, week(started_at)::INT AS iso_week,
       month(started_at)::INT AS cal_month, year(started_at)::INT AS cal_year,
       hour(started_at)::INT AS clock_hour, minute(started_at)::INT AS clock_minute,
       second(started_at)::INT AS clock_second
FROM stg_trips
