SELECT * EXCLUDE (src_row, batch_date), min(batch_date) OVER ride AS first_batch,
       max(batch_date) OVER ride AS last_batch, count(*) OVER ride AS deliveries
FROM stg_trips
WHERE ride_id IS NOT NULL
WINDOW ride AS (PARTITION BY ride_id)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY batch_date DESC, src_row DESC) = 1
