-- Rows exported per preview: up to ten rows of each table.
SELECT 'overall_statistics_preview' AS query_name, least(10, count(*)) AS row_count
FROM @@overall_transaction_statistics@@
UNION ALL
SELECT 'user_summary_preview', least(10, count(*)) FROM @@user_transaction_summary@@
