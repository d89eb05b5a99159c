WITH
-- include: staged_ends
,
-- include: first_mentions
SELECT row_number() OVER (ORDER BY is_end, src_row) AS time_key, member_ts AS ts,
       day(ts)::INT AS cal_day, week(ts)::INT AS iso_week, month(ts)::INT AS cal_month,
       year(ts)::INT AS cal_year, hour(ts)::INT AS clock_hour, minute(ts)::INT AS clock_minute,
       second(ts)::INT AS clock_second
FROM first_mentions WHERE dimension = 'time'
