-- Rows the customer job writes per dataset for one run date.
SELECT 'user_transaction_summary' AS dataset, count(*) AS row_count FROM @@user_transaction_summary@@
UNION ALL SELECT 'overall_transaction_statistics', count(*) FROM @@overall_transaction_statistics@@
UNION ALL SELECT 'top_users_by_spending', count(*) FROM @@top_users_by_spending@@
UNION ALL SELECT 'rejected_users', count(*) FROM @@user_rejects@@
UNION ALL SELECT 'rejected_rentals', count(*) FROM @@customer_rental_rejects@@
