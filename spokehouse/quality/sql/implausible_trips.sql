WITH tested AS (
    SELECT src_row, ride_id,
           started_at IS NULL OR ended_at IS NULL AS no_time,
           ended_at <= started_at AS not_positive,
           ended_at > started_at AND ended_at < started_at + INTERVAL 60 SECONDS
               AND start_station_id = end_station_id AS false_start,
           ended_at > started_at + INTERVAL 24 HOURS AS over_a_day,
           NOT (start_lat BETWEEN -90 AND 90 AND end_lat BETWEEN -90 AND 90
               AND start_lng BETWEEN -180 AND 180 AND end_lng BETWEEN -180 AND 180) AS off_globe,
           (start_lat = 0 AND start_lng = 0) OR (end_lat = 0 AND end_lng = 0) AS zero_position
    FROM stg_trips
)
SELECT src_row, problem, ride_id
FROM tested UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (src_row, ride_id))))
WHERE applies
