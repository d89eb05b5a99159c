WITH
-- include: staged_ends
, numbered AS (
    SELECT *, regexp_extract(station_code, '^([+-]?\d{1,18})(\.\d+)?$', 1) AS whole,
           coalesce(try_cast(whole AS BIGINT), 0) AS num
    FROM trip_ends
),
-- include: numbered_rides
SELECT * FROM numbered_rides
