WITH sizes AS (
    SELECT 'stg_trips' AS table_name, count(*) AS n FROM stg_trips
    UNION ALL SELECT 'stored_fact', count(*) FROM stored_fact
    UNION ALL SELECT 'stored_time', count(*) FROM stored_time
    UNION ALL SELECT 'stored_station', count(*) FROM stored_station
    UNION ALL SELECT 'stored_rider', count(*) FROM stored_rider
    UNION ALL SELECT 'stored_bike', count(*) FROM stored_bike
)
SELECT phase, table_name, if(phase = 'reset', 0, n) AS row_count
FROM (SELECT unnest(['loaded', 'reopened', 'reset', 'reloaded']) AS phase, * FROM sizes)
