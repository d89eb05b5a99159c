-- include: staged_ends
,
-- station_versions: each change in the name and position that a batch mentions most for a code.
states AS (
    SELECT station_code, batch_date, station_name, latitude, longitude
    FROM mentions
    GROUP BY station_code, batch_date, station_name, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY station_code, batch_date
        ORDER BY count(*) DESC, station_name, latitude, longitude) = 1
),
openings AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY station_code ORDER BY batch_date)
    QUALIFY (station_name, latitude, longitude)
        IS DISTINCT FROM lag((station_name, latitude, longitude)) OVER history
),
station_versions AS (
    SELECT station_code, (row_number() OVER history)::INT AS version_no,
           station_name, latitude, longitude, batch_date::VARCHAR AS valid_from,
           coalesce((lead(batch_date) OVER history)::VARCHAR, '9999-12-31') AS valid_to
    FROM openings
    WINDOW history AS (PARTITION BY station_code ORDER BY batch_date)
)
