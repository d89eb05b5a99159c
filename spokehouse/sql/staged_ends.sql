trips AS (SELECT * FROM stg_trips),
-- include: trip_ends
