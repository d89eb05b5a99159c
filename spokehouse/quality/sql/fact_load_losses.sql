WITH
-- include: staged_ends
,
-- include: screened_trips
SELECT batch_date,
       if(start_station_id IS NULL OR end_station_id IS NULL, 'no_code',
          coalesce(c.outcome, 'unknown_station')) AS outcome,
       count(*) AS row_count,
       count(*) FILTER (member_casual <> lower(member_casual) OR rideable_type <> lower(rideable_type))
           AS mixed_case_rows
FROM trips LEFT JOIN candidates c USING (src_row)
GROUP BY 1, 2
