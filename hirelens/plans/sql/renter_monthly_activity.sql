-- Rentals, spending and mean value per renter and UTC start month, renters with a valid row.
WITH rentals AS (
    SELECT user_id, TRY_CAST(total_amount AS DECIMAL(12, 2)) AS amt,
           strftime(CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                         THEN TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP) END, '%Y-%m') AS start_month
    FROM rental_txns
    WHERE coalesce(rental_id <> '', false) AND coalesce(user_id <> '', false)
      AND coalesce(vehicle_id <> '', false)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
)
SELECT user_id, start_month, count(*) AS rentals,
       CAST(sum(amt) AS DOUBLE) AS spending,
       CAST(sum(amt) AS DOUBLE) / count(*) AS average_transaction_value,
       strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date
FROM rentals r
WHERE EXISTS (SELECT 1 FROM renters u
              WHERE u.user_id = r.user_id
                AND coalesce(u.user_id <> '', false) AND coalesce(u.first_name <> '', false)
                AND coalesce(u.last_name <> '', false) AND coalesce(u.email <> '', false)
                AND coalesce(u.creation_date <> '', false))
GROUP BY user_id, start_month
