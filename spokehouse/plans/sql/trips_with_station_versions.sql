WITH
-- include: station_versions
SELECT src_row, batch_date, start_station_id, end_station_id,
       s.version_no AS start_version, s.station_name AS start_name,
       e.version_no AS end_version, e.station_name AS end_name
FROM stg_trips
ASOF LEFT JOIN station_versions s
    ON s.station_code = start_station_id AND batch_date >= s.valid_from::DATE
ASOF LEFT JOIN station_versions e
    ON e.station_code = end_station_id AND batch_date >= e.valid_from::DATE
