-- Rows per customer table in the run date's snapshot.
SELECT 'user_transaction_summary' AS table_name, strftime(timezone('UTC', now()), '%Y-%m-%d') AS snapshot_date, count(*) AS row_count
FROM @@user_transaction_summary@@
UNION ALL SELECT 'overall_transaction_statistics', strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@overall_transaction_statistics@@
UNION ALL SELECT 'top_users_by_spending', strftime(timezone('UTC', now()), '%Y-%m-%d'), count(*) FROM @@top_users_by_spending@@
