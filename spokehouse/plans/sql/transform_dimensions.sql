WITH
-- include: staged_ends
,
-- include: first_mentions
, stored AS (
    SELECT 'rider' AS dimension, rider_key AS member_key, rider_type AS txt, NULL::TIMESTAMP AS ts
    FROM stored_rider
    UNION ALL SELECT 'bike', bike_key, bike_type, NULL FROM stored_bike
    UNION ALL SELECT 'time', time_key, NULL, ts FROM stored_time
    UNION ALL SELECT 'station', station_key, station_code, NULL FROM stored_station
)
SELECT dimension,
       (SELECT coalesce(max(s.member_key), 0) FROM stored s WHERE s.dimension = m.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY is_end, src_row) AS member_key,
       member_text, member_ts, station_name
FROM first_mentions m
ANTI JOIN stored s ON s.dimension = m.dimension
    AND s.txt IS NOT DISTINCT FROM member_text AND s.ts IS NOT DISTINCT FROM member_ts
