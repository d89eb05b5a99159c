WITH numbers AS (
    SELECT code,
           coalesce(try_cast(regexp_extract(code, '^([+-]?\d{1,18})(\.\d+)?$', 1) AS BIGINT), 0) AS num
    FROM (SELECT unnest([start_station_id, end_station_id]) AS code FROM stg_trips
          UNION SELECT station_code FROM stored_station)
),
matches AS (
    SELECT code, num, count(station_key) OVER (PARTITION BY num) AS n
    FROM numbers LEFT JOIN stored_station ON station_code = code
)
SELECT s.num AS start_number, count(*) AS trips, count(*) FILTER (s.n * e.n = 0) AS lost_trips,
       count(*) FILTER (s.n * e.n > 1) AS multiplied_trips, sum(s.n * e.n)::BIGINT AS fact_rows
FROM stg_trips
JOIN matches s ON s.code IS NOT DISTINCT FROM start_station_id
JOIN matches e ON e.code IS NOT DISTINCT FROM end_station_id
GROUP BY s.num
