-- Registered KPI tables: partition columns, leaf partitions and readable rows.
SELECT 'location_performance' AS table_name, 'execution_date,pickup_state,pickup_city' AS partition_columns,
       (SELECT count(*) FROM (SELECT DISTINCT pickup_state, pickup_city FROM @@location_performance@@)) AS partitions,
       (SELECT count(*) FROM @@location_performance@@) AS row_count
UNION ALL
SELECT 'vehicle_type_performance', 'execution_date,vehicle_type',
       (SELECT count(*) FROM (SELECT DISTINCT vehicle_type FROM @@vehicle_type_performance@@)),
       (SELECT count(*) FROM @@vehicle_type_performance@@)
UNION ALL
SELECT 'user_transaction_summary', 'date', 1, (SELECT count(*) FROM @@user_transaction_summary@@)
UNION ALL
SELECT 'overall_transaction_statistics', 'date', 1, 1
UNION ALL
SELECT 'top_users_by_spending', 'date', 1, (SELECT count(*) FROM @@top_users_by_spending@@)
