WITH firsts AS (
    SELECT * FROM (
        SELECT 'rider' AS dimension, member_casual AS member_text, batch_date, src_row FROM stg_trips
        UNION ALL SELECT 'bike', rideable_type, batch_date, src_row FROM stg_trips
    )
    WHERE member_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension, member_text ORDER BY batch_date, src_row) = 1
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY batch_date, src_row) AS member_key,
       member_text, batch_date::TIMESTAMP AS valid_from, '9999-12-31' AS valid_to
FROM firsts
