SELECT *, count(*) AS copies
FROM (
    SELECT * REPLACE (
        if(isnan(start_lat), NULL, start_lat) AS start_lat,
        if(isnan(start_lng), NULL, start_lng) AS start_lng,
        if(isnan(end_lat), NULL, end_lat) AS end_lat,
        if(isnan(end_lng), NULL, end_lng) AS end_lng)
    FROM flat_trips
)
GROUP BY ALL
