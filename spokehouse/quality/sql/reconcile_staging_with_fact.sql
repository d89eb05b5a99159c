WITH
-- include: stored_trips
, staged AS (
    SELECT ride_id, count(*) AS n,
           arg_max((started_at, ended_at, start_station_id, end_station_id), src_row) AS outline
    FROM stg_trips WHERE ride_id IS NOT NULL GROUP BY ride_id
),
stored AS (
    SELECT ride_id, count(*) AS n,
           arg_min((started_at, ended_at, start_code, end_code), trip_key) AS outline
    FROM stored_trips WHERE ride_id IS NOT NULL GROUP BY ride_id
)
SELECT ride_id,
       CASE WHEN f.n IS NULL THEN 'only_staged' WHEN s.n IS NULL THEN 'only_stored'
            WHEN s.outline IS NOT DISTINCT FROM f.outline THEN 'same' ELSE 'changed' END AS state,
       coalesce(s.n, 0) AS staged_rows, coalesce(f.n, 0) AS fact_rows
FROM staged s FULL JOIN stored f USING (ride_id)
