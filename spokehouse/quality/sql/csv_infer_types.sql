WITH
-- include: csv_fields
SELECT file_name, column_name,
       CASE WHEN count(txt) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(txt, '[+-]?\d{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(txt, '[+-]?\d+(\.\d+)?')) THEN 'decimal'
            ELSE 'text'
       END AS inferred_type,
       count(txt) AS present,
       if(inferred_type = 'decimal', count(*) FILTER (txt LIKE '%.%0'), 0) AS lost_zeros
FROM csv_fields
GROUP BY file_name, column_name
