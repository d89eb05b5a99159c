-- csv_trips: the well-formed lines, typed, in arrival order and with what is wrong with their values.
csv_trips AS (
    SELECT file_name, line_id, row_number() OVER (ORDER BY file_name, line_id) AS src_row,
           max(txt) FILTER (column_name = 'ride_id') AS ride_id,
           max(txt) FILTER (column_name = 'rideable_type') AS rideable_type,
           max(ts) FILTER (column_name = 'started_at') AS started_at,
           max(ts) FILTER (column_name = 'ended_at') AS ended_at,
           max(txt) FILTER (column_name = 'start_station_name') AS start_station_name,
           max(txt) FILTER (column_name = 'start_station_id') AS start_station_id,
           max(txt) FILTER (column_name = 'end_station_name') AS end_station_name,
           max(txt) FILTER (column_name = 'end_station_id') AS end_station_id,
           max(num) FILTER (column_name = 'start_lat') AS start_lat,
           max(num) FILTER (column_name = 'start_lng') AS start_lng,
           max(num) FILTER (column_name = 'end_lat') AS end_lat,
           max(num) FILTER (column_name = 'end_lng') AS end_lng,
           max(txt) FILTER (column_name = 'member_casual') AS member_casual,
           CASE WHEN bool_or(column_name LIKE '%ed_at' AND txt IS NOT NULL AND ts IS NULL) THEN 'bad_time'
                WHEN bool_or(column_name[-3:] IN ('lat', 'lng') AND txt IS NOT NULL AND num IS NULL)
                    THEN 'bad_number'
                WHEN bool_or(length(txt) > CASE WHEN column_name LIKE '%id' THEN 50
                                                WHEN column_name LIKE '%name' THEN 255
                                                WHEN column_name IN ('rideable_type', 'member_casual') THEN 20
                                           END) THEN 'too_long'
           END AS defect
    FROM csv_fields
    GROUP BY file_name, line_id
)
