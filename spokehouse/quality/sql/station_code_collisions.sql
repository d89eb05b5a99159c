WITH converted AS (
    SELECT station_code, count(*) AS mentions,
           if(regexp_full_match(station_code, '[+-]?\d{1,18}(\.\d+)?'),
              try_cast(station_code AS DOUBLE), NULL) AS as_number,
           if(as_number IS NULL, 0, try_cast(split_part(station_code, '.', 1) AS BIGINT)) AS truncated,
           if(regexp_full_match(replace(station_code, '.', ''), '[+-]?\d{1,18}'),
              try_cast(replace(station_code, '.', '') AS BIGINT), 0) AS dotless
    FROM (SELECT unnest([start_station_id, end_station_id]) AS station_code FROM stg_trips)
    GROUP BY station_code
)
SELECT *, count(*) OVER (PARTITION BY truncated) AS codes_per_truncated,
       count(*) OVER (PARTITION BY dotless) AS codes_per_dotless
FROM converted
