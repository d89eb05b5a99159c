WITH
-- include: csv_trips
, trips AS (SELECT *, NULL::DATE AS batch_date FROM csv_trips WHERE defect IS NULL),
-- include: trip_ends
,
-- include: screened_trips
SELECT * FROM facts
