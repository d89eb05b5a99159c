WITH
-- include: staged_ends
, numbered AS (
    SELECT *, replace(station_code, '.', '') AS digits,
           if(regexp_full_match(digits, '[+-]?\d{1,18}'), try_cast(digits AS BIGINT), 0) AS num
    FROM trip_ends
),
-- include: numbered_rides
SELECT * FROM numbered_rides
