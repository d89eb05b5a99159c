SELECT * REPLACE (
    if(isnan(start_lat), NULL, start_lat) / 1e6 AS start_lat,
    if(isnan(start_lng), NULL, start_lng) / 1e6 AS start_lng,
    if(isnan(end_lat), NULL, end_lat) / 1e6 AS end_lat,
    if(isnan(end_lng), NULL, end_lng) / 1e6 AS end_lng)
FROM flat_trips
