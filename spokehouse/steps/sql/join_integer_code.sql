WITH
-- include: staged_ends
, numbered AS (
    SELECT *, regexp_extract(station_code, '^([+-]?\d{1,18})(\.\d+)?$', 1) AS whole,
           coalesce(try_cast(whole AS BIGINT), 0) AS station_number
    FROM (FROM trip_ends UNION ALL BY NAME FROM stored_station)
)
SELECT station_number, e.src_row, e.is_end, count(*) AS matches, min(s.station_key) AS station_key
FROM numbered e JOIN numbered s USING (station_number)
WHERE e.src_row IS NOT NULL AND s.station_key IS NOT NULL
GROUP BY ALL
