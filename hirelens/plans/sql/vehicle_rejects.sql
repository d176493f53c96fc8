-- Distinct registry rows without a vehicle id or type.
SELECT DISTINCT *
FROM fleet_vehicles
WHERE NOT (coalesce(vehicle_id <> '', false) AND coalesce(vehicle_type <> '', false))
