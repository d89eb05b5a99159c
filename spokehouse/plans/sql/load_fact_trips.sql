WITH
-- include: staged_ends
,
-- include: first_mentions
,
-- include: screened_trips
, members AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY is_end, src_row) AS member_key
    FROM first_mentions
)
SELECT ride_id, st.member_key AS start_time_key, et.member_key AS end_time_key,
       r.member_key AS rider_key, s.member_key AS start_station_key,
       e.member_key AS end_station_key, b.member_key AS bike_key
FROM facts
JOIN members st ON st.dimension = 'time' AND st.member_ts IS NOT DISTINCT FROM started_at
JOIN members et ON et.dimension = 'time' AND et.member_ts IS NOT DISTINCT FROM ended_at
JOIN members r ON r.dimension = 'rider' AND r.member_text IS NOT DISTINCT FROM rider_type
JOIN members b ON b.dimension = 'bike' AND b.member_text IS NOT DISTINCT FROM bike_type
JOIN members s ON s.dimension = 'station' AND s.member_text = start_code
JOIN members e ON e.dimension = 'station' AND e.member_text = end_code
