-- Rows read, kept and set aside (distinct) per job and input.
SELECT 'fleet' AS job, 'rental_txns' AS dataset, count(*) AS raw_rows,
       count(*) FILTER (WHERE coalesce(rental_id <> '', false) AND coalesce(vehicle_id <> '', false)
      AND coalesce(rental_start_time <> '', false) AND coalesce(rental_end_time <> '', false)
      AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)) AS valid_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_txns WHERE NOT (coalesce(rental_id <> '', false) AND coalesce(vehicle_id <> '', false)
      AND coalesce(rental_start_time <> '', false) AND coalesce(rental_end_time <> '', false)
      AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)))) AS rejected_rows,
       strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date
FROM rental_txns
UNION ALL
SELECT 'fleet', 'fleet_vehicles', count(*), count(*) FILTER (WHERE coalesce(vehicle_id <> '', false) AND coalesce(vehicle_type <> '', false)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_vehicles WHERE NOT (coalesce(vehicle_id <> '', false) AND coalesce(vehicle_type <> '', false)))),
       strftime(timezone('UTC', now()), '%Y-%m-%d')
FROM fleet_vehicles
UNION ALL
SELECT 'fleet', 'rental_locations', count(*), count(*) FILTER (WHERE location_id IS NOT NULL AND coalesce(location_name <> '', false)
      AND coalesce(city <> '', false) AND coalesce(state <> '', false)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_locations WHERE NOT (location_id IS NOT NULL AND coalesce(location_name <> '', false)
      AND coalesce(city <> '', false) AND coalesce(state <> '', false)))),
       strftime(timezone('UTC', now()), '%Y-%m-%d')
FROM rental_locations
UNION ALL
SELECT 'customer', 'rental_txns', count(*), count(*) FILTER (WHERE coalesce(rental_id <> '', false) AND coalesce(user_id <> '', false)
      AND coalesce(vehicle_id <> '', false)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_txns WHERE NOT (coalesce(rental_id <> '', false) AND coalesce(user_id <> '', false)
      AND coalesce(vehicle_id <> '', false)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)))),
       strftime(timezone('UTC', now()), '%Y-%m-%d')
FROM rental_txns
UNION ALL
SELECT 'customer', 'renters', count(*), count(*) FILTER (WHERE coalesce(user_id <> '', false) AND coalesce(first_name <> '', false)
      AND coalesce(last_name <> '', false) AND coalesce(email <> '', false)
      AND coalesce(creation_date <> '', false)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM renters WHERE NOT (coalesce(user_id <> '', false) AND coalesce(first_name <> '', false)
      AND coalesce(last_name <> '', false) AND coalesce(email <> '', false)
      AND coalesce(creation_date <> '', false)))),
       strftime(timezone('UTC', now()), '%Y-%m-%d')
FROM renters
