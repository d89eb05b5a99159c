WITH
-- include: csv_trips
SELECT file_name, coalesce(l.defect, t.defect, 'valid') AS outcome, count(*) AS line_count
FROM csv_data_lines l LEFT JOIN csv_trips t USING (file_name, line_id)
GROUP BY ALL
