WITH
-- include: csv_trips
SELECT file_name, count(src_row) AS staged_rows, count(*) - count(src_row) AS refused_rows,
       count(DISTINCT ride_id) AS rides, min(started_at) AS first_start, max(started_at) AS last_start
FROM csv_data_lines LEFT JOIN (FROM csv_trips WHERE defect IS NULL) USING (file_name, line_id)
GROUP BY file_name
