WITH listed AS (
    SELECT ride_id, started_at,
           [if(isfinite(v), v, NULL) FOR v IN [start_lat, start_lng, end_lat, end_lng]] AS given,
           [if(abs(v) >= 100, v / pow(10, length(printf('%.0f', floor(abs(v)))) - 2), v) FOR v IN given] AS fixed
    FROM flat_trips
)
SELECT ride_id, started_at, fixed[1] AS start_lat, fixed[2] AS start_lng, fixed[3] AS end_lat,
       fixed[4] AS end_lng, len([v FOR v IN given IF abs(v) >= 100])::INT AS repaired
FROM listed
