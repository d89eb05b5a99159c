WITH
-- include: station_versions
SELECT * FROM station_versions
