-- Rows the fleet job writes per dataset for one run date.
SELECT 'location_performance' AS dataset, count(*) AS row_count FROM @@location_performance@@
UNION ALL SELECT 'vehicle_type_performance', count(*) FROM @@vehicle_type_performance@@
UNION ALL SELECT 'rejected_rentals', count(*) FROM @@fleet_rental_rejects@@
UNION ALL SELECT 'rejected_vehicles', count(*) FROM @@vehicle_rejects@@
UNION ALL SELECT 'rejected_locations', count(*) FROM @@location_rejects@@
