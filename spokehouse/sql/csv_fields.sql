-- csv_data_lines: every data line with its fields; csv_fields: one row per field of a well-formed one.
csv_split AS (
    SELECT file_name, line_id,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN
               [CASE WHEN f LIKE '"%' THEN replace(f[2:-3], '""', '"') ELSE f[1:-2] END
                FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),')]
           END AS fields
    FROM trip_csv
    WHERE line_text <> ''
),
csv_data_lines AS (
    SELECT l.file_name, l.line_id, l.fields, h.fields AS names,
           CASE WHEN list_sort(h.fields) IS DISTINCT FROM list_sort([
                    'ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
                    'start_station_id', 'end_station_name', 'end_station_id', 'start_lat',
                    'start_lng', 'end_lat', 'end_lng', 'member_casual']) THEN 'bad_header'
                WHEN len(l.fields) IS DISTINCT FROM 13 THEN 'malformed'
           END AS defect
    FROM csv_split l JOIN csv_split h ON h.file_name = l.file_name AND h.is_header
    WHERE NOT l.is_header
),
csv_fields AS (
    SELECT file_name, line_id, column_name,
           CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN field END AS txt,
           CASE WHEN regexp_full_match(txt, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(txt AS TIMESTAMP) END AS iso_time,
           CASE WHEN regexp_full_match(txt, '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d')
                THEN try_strptime(txt, '%d.%m.%Y %H:%M') END AS dotted_time,
           coalesce(iso_time, dotted_time) AS ts,
           CASE WHEN regexp_full_match(txt, '[+-]?\d+(\.\d+)?') THEN try_cast(txt AS DOUBLE) END AS num
    FROM (SELECT file_name, line_id, unnest(names) AS column_name, unnest(fields) AS field
          FROM csv_data_lines WHERE defect IS NULL)
)
