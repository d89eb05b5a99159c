WITH
-- include: stored_trips
SELECT start_hour, rider_type, count(*) AS trips
FROM stored_trips WHERE has_start_time AND has_rider
GROUP BY ALL
ORDER BY trips DESC, start_hour NULLS LAST, rider_type NULLS LAST
LIMIT 10
