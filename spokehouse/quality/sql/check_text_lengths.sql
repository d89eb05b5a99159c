WITH limits (column_name, target, max_length) AS (
    VALUES ('ride_id', 'code_keyed', 50),
           ('start_station_id', 'code_keyed', 50), ('end_station_id', 'code_keyed', 50),
           ('start_station_name', 'code_keyed', 100), ('end_station_name', 'code_keyed', 100),
           ('rideable_type', 'code_keyed', 50), ('member_casual', 'code_keyed', 20),
           ('start_station_name', 'name_keyed', 168), ('end_station_name', 'name_keyed', 168),
           ('rideable_type', 'name_keyed', 50), ('member_casual', 'name_keyed', 20)
),
texts AS (
    FROM stg_trips UNPIVOT (txt FOR column_name IN (
        ride_id, rideable_type, member_casual,
        start_station_id, end_station_id, start_station_name, end_station_name))
)
SELECT src_row, column_name, target, length(txt)::INT AS text_length, max_length
FROM texts JOIN limits USING (column_name)
WHERE length(txt) > max_length
