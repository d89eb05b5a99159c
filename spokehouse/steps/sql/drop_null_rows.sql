WITH
-- include: staged_ends
SELECT * EXCLUDE (batch_date) FROM mentions
