-- Per renter key: rental count, total spending and mean transaction value.
WITH rentals AS (
    SELECT user_id, TRY_CAST(total_amount AS DECIMAL(12, 2)) AS amt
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
SELECT u.user_id, u.first_name, u.last_name, u.email, u.is_active, u.creation_date,
       count(*) AS total_rental_transactions,
       CAST(sum(r.amt) AS DOUBLE) AS total_spending,
       CAST(sum(r.amt) AS DOUBLE) / count(*) AS average_transaction_value,
       strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date
FROM rentals r JOIN users u ON r.user_id = u.user_id
GROUP BY u.user_id, u.first_name, u.last_name, u.email, u.is_active, u.creation_date
