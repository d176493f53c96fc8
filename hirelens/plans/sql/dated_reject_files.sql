-- The fleet job's three reject sets as written under <dataset>/<run_date>.
SELECT 'rentals' AS dataset, 'rentals/' || strftime(timezone('UTC', now()), '%Y-%m-%d') AS relative_path, count(*) AS row_count
FROM @@fleet_rental_rejects@@
UNION ALL SELECT 'vehicles', 'vehicles/' || strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@vehicle_rejects@@
UNION ALL SELECT 'locations', 'locations/' || strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@location_rejects@@
