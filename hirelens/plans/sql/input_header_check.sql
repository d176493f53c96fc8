-- Required columns per job and input table, and whether the table has them.
WITH required(job, dataset, required_column) AS (
    VALUES ('fleet', 'fleet_vehicles', 'vehicle_id'), ('fleet', 'fleet_vehicles', 'vehicle_type'),
           ('fleet', 'rental_txns', 'rental_id'), ('fleet', 'rental_txns', 'vehicle_id'),
           ('fleet', 'rental_txns', 'rental_start_time'), ('fleet', 'rental_txns', 'rental_end_time'),
           ('fleet', 'rental_txns', 'pickup_location'), ('fleet', 'rental_txns', 'dropoff_location'),
           ('fleet', 'rental_txns', 'total_amount'),
           ('fleet', 'rental_locations', 'location_id'), ('fleet', 'rental_locations', 'location_name'),
           ('fleet', 'rental_locations', 'city'), ('fleet', 'rental_locations', 'state'),
           ('customer', 'renters', 'user_id'), ('customer', 'renters', 'first_name'),
           ('customer', 'renters', 'last_name'), ('customer', 'renters', 'email'),
           ('customer', 'renters', 'is_active'), ('customer', 'renters', 'creation_date'),
           ('customer', 'rental_txns', 'rental_id'), ('customer', 'rental_txns', 'user_id'),
           ('customer', 'rental_txns', 'vehicle_id'), ('customer', 'rental_txns', 'total_amount')
)
SELECT job, dataset, required_column,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = required.dataset AND c.column_name = required.required_column)
           AS present
FROM required
