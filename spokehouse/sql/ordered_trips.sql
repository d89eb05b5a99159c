-- ordered_trips: the rows of keyless, numbered in the order of their 13 columns with nulls last.
ordered_trips AS (
    SELECT *, NULL::DATE AS batch_date,
           row_number() OVER (
               ORDER BY ride_id, rideable_type, started_at, ended_at, start_station_name,
                        start_station_id, end_station_name, end_station_id,
                        start_lat, start_lng, end_lat, end_lng, member_casual) AS src_row
    FROM keyless
)
