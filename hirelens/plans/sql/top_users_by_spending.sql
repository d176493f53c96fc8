-- The 100 renter summary rows with the highest exact spending; ties by renter key.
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
), summary AS (
    SELECT u.user_id, u.first_name, u.last_name, u.email, u.is_active, u.creation_date,
           count(*) AS n, sum(r.amt) AS spent
    FROM rentals r JOIN users u ON r.user_id = u.user_id
    GROUP BY u.user_id, u.first_name, u.last_name, u.email, u.is_active, u.creation_date
)
SELECT user_id, first_name, last_name, email, is_active, creation_date,
       n AS total_rental_transactions,
       CAST(spent AS DOUBLE) AS total_spending,
       CAST(spent AS DOUBLE) / n AS average_transaction_value,
       strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date
FROM summary
ORDER BY spent DESC NULLS LAST, user_id ASC NULLS LAST, first_name ASC NULLS LAST,
         last_name ASC NULLS LAST, email ASC NULLS LAST, is_active ASC NULLS LAST,
         creation_date ASC NULLS LAST
LIMIT 100
