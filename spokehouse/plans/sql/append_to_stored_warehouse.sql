WITH
-- include: staged_ends
, offered AS (FROM trips),
-- include: appended_trips
SELECT * FROM appended_trips
