-- Declared columns of each input table against the stored column of the same name.
WITH declared(dataset, column_name, declared_type) AS (
    VALUES ('rental_txns', 'rental_id', 'string'), ('rental_txns', 'user_id', 'string'),
           ('rental_txns', 'vehicle_id', 'string'), ('rental_txns', 'rental_start_time', 'string'),
           ('rental_txns', 'rental_end_time', 'string'), ('rental_txns', 'pickup_location', 'bigint'),
           ('rental_txns', 'dropoff_location', 'bigint'), ('rental_txns', 'total_amount', 'float'),
           ('fleet_vehicles', 'active', 'int'), ('fleet_vehicles', 'vehicle_license_number', 'string'),
           ('fleet_vehicles', 'registration_name', 'string'), ('fleet_vehicles', 'license_type', 'string'),
           ('fleet_vehicles', 'expiration_date', 'string'), ('fleet_vehicles', 'permit_license_number', 'string'),
           ('fleet_vehicles', 'certification_date', 'string'), ('fleet_vehicles', 'vehicle_year', 'int'),
           ('fleet_vehicles', 'base_telephone_number', 'string'), ('fleet_vehicles', 'base_address', 'string'),
           ('fleet_vehicles', 'vehicle_id', 'string'), ('fleet_vehicles', 'last_update_timestamp', 'string'),
           ('fleet_vehicles', 'brand', 'string'), ('fleet_vehicles', 'vehicle_type', 'string'),
           ('rental_locations', 'location_id', 'bigint'), ('rental_locations', 'location_name', 'string'),
           ('rental_locations', 'address', 'string'), ('rental_locations', 'city', 'string'),
           ('rental_locations', 'state', 'string'), ('rental_locations', 'zip_code', 'int'),
           ('rental_locations', 'latitude', 'float'), ('rental_locations', 'longitude', 'float'),
           ('renters', 'user_id', 'string'), ('renters', 'first_name', 'string'),
           ('renters', 'last_name', 'string'), ('renters', 'email', 'string'),
           ('renters', 'phone_number', 'string'), ('renters', 'driver_license_number', 'string'),
           ('renters', 'driver_license_expiry', 'string'), ('renters', 'creation_date', 'string'),
           ('renters', 'is_active', 'int')
), found AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
                          ELSE lower(data_type) END AS found_type
    FROM information_schema.columns
)
SELECT d.dataset, d.column_name, d.declared_type, f.found_type,
       coalesce(f.found_type = d.declared_type, false) AS matches
FROM declared d
LEFT JOIN found f ON f.table_name = d.dataset AND f.column_name = d.column_name
