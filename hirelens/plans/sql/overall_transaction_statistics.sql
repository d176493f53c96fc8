-- One row of totals over customer-valid rentals joined to valid renters.
WITH rentals AS (
    SELECT user_id, vehicle_id, TRY_CAST(total_amount AS DECIMAL(12, 2)) AS amt
    FROM rental_txns
    WHERE coalesce(rental_id <> '', false) AND coalesce(user_id <> '', false)
      AND coalesce(vehicle_id <> '', false)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
), users AS (
    SELECT user_id
    FROM renters
    WHERE coalesce(user_id <> '', false) AND coalesce(first_name <> '', false)
      AND coalesce(last_name <> '', false) AND coalesce(email <> '', false)
      AND coalesce(creation_date <> '', false)
)
SELECT CAST(sum(r.amt) AS DOUBLE) AS overall_total_revenue,
       CAST(sum(r.amt) AS DOUBLE) / NULLIF(count(*), 0) AS overall_avg_transaction_value,
       count(*) AS overall_total_transactions,
       count(DISTINCT r.user_id) AS overall_total_unique_users,
       count(DISTINCT r.vehicle_id) AS overall_total_unique_vehicles_rented,
       strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date
FROM rentals r JOIN users u ON r.user_id = u.user_id
