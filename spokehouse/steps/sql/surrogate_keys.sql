SELECT row_number() OVER () AS trip_key, * FROM (FROM flat_trips ORDER BY ALL NULLS FIRST)
