SELECT * FROM stored_station WHERE station_key = 1726
