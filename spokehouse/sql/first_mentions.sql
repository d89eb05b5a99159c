-- first_mentions: where each rider, bike, time and station of trips first appears.
first_mentions AS (
    SELECT * FROM (
        SELECT 'rider' AS dimension, lower(member_casual) AS member_text, NULL::TIMESTAMP AS member_ts,
               NULL::VARCHAR AS station_name, false AS is_end, src_row
        FROM trips
        UNION ALL SELECT 'bike', lower(rideable_type), NULL, NULL, false, src_row FROM trips
        UNION ALL SELECT 'time', NULL, ts, NULL, is_end, src_row FROM trip_ends
        UNION ALL SELECT 'station', station_code, NULL, station_name, is_end, src_row FROM mentions
    )
    QUALIFY row_number() OVER (PARTITION BY dimension, member_text, member_ts ORDER BY is_end, src_row) = 1
)
