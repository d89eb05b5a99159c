WITH
-- include: csv_trips
SELECT * EXCLUDE (line_id, src_row, defect) REPLACE (
           if(abs(start_lat) > 180, start_lat / 1e6, start_lat) AS start_lat,
           if(abs(start_lng) > 180, start_lng / 1e6, start_lng) AS start_lng,
           if(abs(end_lat) > 180, end_lat / 1e6, end_lat) AS end_lat,
           if(abs(end_lng) > 180, end_lng / 1e6, end_lng) AS end_lng)
FROM csv_trips
WHERE file_name NOT IN (SELECT file_name FROM csv_data_lines WHERE defect IS NOT NULL)
  AND file_name NOT IN (SELECT file_name FROM csv_trips WHERE defect IS NOT NULL)
