WITH
-- include: csv_fields
SELECT line_id, s.txt AS started_at_text, e.txt AS ended_at_text,
       s.ts AS started_at, e.ts AS ended_at
FROM csv_fields s JOIN csv_fields e USING (line_id)
WHERE s.column_name = 'started_at' AND e.column_name = 'ended_at'
