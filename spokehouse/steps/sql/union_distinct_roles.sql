WITH
-- include: staged_ends
SELECT ts, is_end, src_row, count(*) OVER (PARTITION BY ts) AS mentions
FROM trip_ends
QUALIFY row_number() OVER (PARTITION BY ts ORDER BY is_end, src_row) = 1
