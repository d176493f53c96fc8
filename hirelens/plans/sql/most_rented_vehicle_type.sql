-- The vehicle type with the most rentals; ties by type.
SELECT vehicle_type, total_transactions_by_vehicle_type
FROM @@vehicle_type_performance@@
ORDER BY total_transactions_by_vehicle_type DESC NULLS LAST, vehicle_type ASC NULLS LAST
LIMIT 1
