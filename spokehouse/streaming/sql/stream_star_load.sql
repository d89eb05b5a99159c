WITH
-- include: staged_ends
,
-- include: screened_trips
SELECT DISTINCT ride_id, started_at, ended_at, rider_type, bike_type, start_code, end_code
FROM candidates
