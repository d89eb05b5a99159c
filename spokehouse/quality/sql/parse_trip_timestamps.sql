WITH
-- include: csv_fields
SELECT file_name, column_name, count(iso_time) AS iso_values, count(dotted_time) AS dotted_values,
       count(*) - count(txt) AS missing_values, count(txt) - count(ts) AS unreadable_values,
       min(ts) AS earliest, max(ts) AS latest, unreadable_values = 0 AS strict_ok
FROM csv_fields
WHERE column_name IN ('started_at', 'ended_at')
GROUP BY file_name, column_name
