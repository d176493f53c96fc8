-- Rows per KPI table and snapshot after running the day before, then the run date twice.
WITH counts AS (
    SELECT 'location_performance' AS table_name, count(*) AS row_count FROM @@location_performance@@
    UNION ALL SELECT 'vehicle_type_performance', count(*) FROM @@vehicle_type_performance@@
    UNION ALL SELECT 'user_transaction_summary', count(*) FROM @@user_transaction_summary@@
    UNION ALL SELECT 'overall_transaction_statistics', count(*) FROM @@overall_transaction_statistics@@
    UNION ALL SELECT 'top_users_by_spending', count(*) FROM @@top_users_by_spending@@
), dates AS (
    SELECT strftime(timezone('UTC', now()), '%Y-%m-%d') AS snapshot_date
    UNION ALL
    SELECT strftime(timezone('UTC', now()) - INTERVAL 1 DAY, '%Y-%m-%d')
)
SELECT c.table_name, d.snapshot_date, c.row_count FROM counts c, dates d
