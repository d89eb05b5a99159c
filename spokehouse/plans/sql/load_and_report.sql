WITH
-- include: staged_ends
,
-- include: screened_trips
, counted AS (
    SELECT 'station_hour' AS report, hour(started_at)::INT AS start_hour, start_name AS label,
           count(*) AS trips
    FROM facts GROUP BY ALL
    UNION ALL SELECT 'rider_hour', hour(started_at)::INT, rider_type, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT 'bike', NULL, bike_type, count(*) FROM facts GROUP BY ALL
)
SELECT report,
       row_number() OVER (
           PARTITION BY report ORDER BY trips DESC, start_hour NULLS LAST, label NULLS LAST)::INT AS place,
       start_hour, label, trips
FROM counted
QUALIFY place <= 10 OR report = 'bike'
