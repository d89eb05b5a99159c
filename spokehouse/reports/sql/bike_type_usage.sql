SELECT bike_type, count(*) AS trips,
       row_number() OVER (ORDER BY count(*) DESC, bike_type NULLS LAST)::INT AS place
FROM stored_fact JOIN stored_bike USING (bike_key)
GROUP BY bike_type
