-- Stored rentals after all changes: the newest usable change per rental id replaces or removes its rows.
WITH usable AS (
    SELECT * FROM rental_changes WHERE rental_id <> '' AND lower(trim(change_type, ' ')) IN ('upsert', 'cancel')
), newest AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY change_no DESC) = 1
)
SELECT * FROM rental_txns WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM newest)
UNION ALL
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location, total_amount
FROM newest WHERE lower(trim(change_type, ' ')) = 'upsert'
