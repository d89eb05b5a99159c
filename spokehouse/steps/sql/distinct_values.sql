SELECT 'member_casual' AS column_name, member_casual AS spelling, count(*) AS trips
FROM stg_trips GROUP BY ALL
UNION ALL
SELECT 'rideable_type', rideable_type, count(*) FROM stg_trips GROUP BY ALL
