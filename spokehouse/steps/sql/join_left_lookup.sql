WITH
-- include: stored_keys
SELECT * FROM stored_keys
