-- Valid rentals the KPI inner joins drop: unknown vehicle, unknown or rejected renter.
SELECT 'unknown_vehicle' AS reason, r.rental_id, r.user_id, r.vehicle_id, r.total_amount
FROM rental_txns r
WHERE coalesce(rental_id <> '', false) AND coalesce(vehicle_id <> '', false)
      AND coalesce(rental_start_time <> '', false) AND coalesce(rental_end_time <> '', false)
      AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND NOT EXISTS (SELECT 1 FROM fleet_vehicles v WHERE v.vehicle_id = r.vehicle_id)
UNION ALL
SELECT 'unknown_or_rejected_user', r.rental_id, r.user_id, r.vehicle_id, r.total_amount
FROM rental_txns r
WHERE coalesce(rental_id <> '', false) AND coalesce(user_id <> '', false)
      AND coalesce(vehicle_id <> '', false)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND NOT EXISTS (SELECT 1 FROM renters u WHERE u.user_id = r.user_id AND coalesce(user_id <> '', false) AND coalesce(first_name <> '', false)
      AND coalesce(last_name <> '', false) AND coalesce(email <> '', false)
      AND coalesce(creation_date <> '', false))
