WITH frequencies AS (
    SELECT batch_date::DATE AS batch_date, column_name, txt, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (src_row))::VARCHAR FROM stg_trips)
    UNPIVOT INCLUDE NULLS (txt FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
    GROUP BY ALL
)
SELECT batch_date, column_name, sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (txt IS NULL), 0) AS null_count, count(txt) AS distinct_count,
       coalesce(max(n) FILTER (txt IS NOT NULL), 0) AS top_count,
       if(regexp_matches(column_name, '_(at|lat|lng)$'), NULL, max(length(txt)))::INT AS max_length
FROM frequencies
GROUP BY batch_date, column_name
