-- Distinct rental rows missing a value the fleet job requires.
SELECT DISTINCT *
FROM rental_txns
WHERE NOT (coalesce(rental_id <> '', false) AND coalesce(vehicle_id <> '', false)
      AND coalesce(rental_start_time <> '', false) AND coalesce(rental_end_time <> '', false)
      AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount))
