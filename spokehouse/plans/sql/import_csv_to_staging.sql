WITH
-- include: csv_trips
SELECT * EXCLUDE (line_id, src_row, defect) FROM csv_trips WHERE defect IS NULL
