-- Distinct rental rows missing a value the customer job requires.
SELECT DISTINCT *
FROM rental_txns
WHERE NOT (coalesce(rental_id <> '', false) AND coalesce(user_id <> '', false)
      AND coalesce(vehicle_id <> '', false)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount))
