WITH RECURSIVE
-- include: staged_ends
, links AS (SELECT DISTINCT station_code, station_name FROM trip_ends WHERE station_code IS NOT NULL),
reached (station_code, other) AS (
    SELECT station_code, station_code FROM links
    UNION
    SELECT r.station_code, b.station_code
    FROM reached r JOIN links a ON a.station_code = r.other JOIN links b USING (station_name)
)
SELECT r.station_code, min(other) AS group_code, count(DISTINCT other) AS group_codes,
       count(DISTINCT station_name) AS group_names
FROM reached r JOIN links ON links.station_code = other
GROUP BY r.station_code
