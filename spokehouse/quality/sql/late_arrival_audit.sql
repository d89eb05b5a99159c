WITH lags AS (
    SELECT batch_date,
           (epoch_us(max(started_at) OVER (ORDER BY src_row)) - epoch_us(started_at)) / 1e6 AS behind
    FROM stg_trips WHERE started_at IS NOT NULL
)
SELECT batch_date, count(*) AS timed_rows, count(*) FILTER (behind > 3600) AS over_hour,
       count(*) FILTER (behind > 86400) AS over_day, count(*) FILTER (behind > 604800) AS over_week,
       max(behind) AS max_lag_seconds
FROM lags
GROUP BY batch_date
