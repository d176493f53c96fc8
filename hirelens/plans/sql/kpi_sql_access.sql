-- Rows per registered table and snapshot.
SELECT 'location_performance' AS table_name, strftime(timezone('UTC', now()), '%Y-%m-%d') AS snapshot_date, count(*) AS row_count
FROM @@location_performance@@
UNION ALL SELECT 'vehicle_type_performance', strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@vehicle_type_performance@@
UNION ALL SELECT 'user_transaction_summary', strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@user_transaction_summary@@
UNION ALL SELECT 'overall_transaction_statistics', strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@overall_transaction_statistics@@
UNION ALL SELECT 'top_users_by_spending', strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@top_users_by_spending@@
