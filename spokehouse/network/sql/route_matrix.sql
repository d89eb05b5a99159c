WITH
-- include: stored_trips
, routes AS (
    SELECT start_code, end_code, count(*) AS trips
    FROM stored_trips WHERE start_code IS NOT NULL AND end_code IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, coalesce(back.trips, 0) AS return_trips,
       r.trips / sum(r.trips) OVER (PARTITION BY r.start_code) AS origin_share,
       row_number() OVER (PARTITION BY r.start_code ORDER BY r.trips DESC, r.end_code)::INT AS place
FROM routes r
LEFT JOIN routes back ON back.start_code = r.end_code AND back.end_code = r.start_code
