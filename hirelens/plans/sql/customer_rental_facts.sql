-- Customer-valid rentals joined to every valid renter row of the same user.
WITH rentals AS (
    SELECT rental_id, user_id, vehicle_id, total_amount
    FROM rental_txns
    WHERE coalesce(rental_id <> '', false) AND coalesce(user_id <> '', false)
      AND coalesce(vehicle_id <> '', false)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
), users AS (
    SELECT user_id, first_name, last_name, email, is_active, creation_date
    FROM renters
    WHERE coalesce(user_id <> '', false) AND coalesce(first_name <> '', false)
      AND coalesce(last_name <> '', false) AND coalesce(email <> '', false)
      AND coalesce(creation_date <> '', false)
)
SELECT r.rental_id, r.user_id, r.vehicle_id,
       CAST(TRY_CAST(r.total_amount AS DECIMAL(12, 2)) AS DOUBLE) AS total_amount,
       u.first_name, u.last_name, u.email, u.is_active, u.creation_date
FROM rentals r JOIN users u ON r.user_id = u.user_id
