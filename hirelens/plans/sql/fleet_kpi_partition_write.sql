-- Rows per leaf partition of the two fleet tables for the run date.
SELECT 'location_performance' AS table_name, strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date,
       pickup_state AS part_1, pickup_city AS part_2, count(*) AS row_count
FROM @@location_performance@@
GROUP BY pickup_state, pickup_city
UNION ALL
SELECT 'vehicle_type_performance', strftime(timezone('UTC', now()), '%Y-%m-%d'), vehicle_type, CAST(NULL AS VARCHAR), count(*)
FROM @@vehicle_type_performance@@
GROUP BY vehicle_type
