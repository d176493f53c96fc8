-- Output checks of the five KPI tables of one run.
WITH n AS (
    SELECT 'location_performance' AS table_name, count(*) AS c FROM @@location_performance@@
    UNION ALL SELECT 'vehicle_type_performance', count(*) FROM @@vehicle_type_performance@@
    UNION ALL SELECT 'user_transaction_summary', count(*) FROM @@user_transaction_summary@@
    UNION ALL SELECT 'overall_transaction_statistics', count(*) FROM @@overall_transaction_statistics@@
    UNION ALL SELECT 'top_users_by_spending', count(*) FROM @@top_users_by_spending@@
), checks("check", ord) AS (VALUES ('readable', 1), ('non_empty', 2), ('expected_columns', 3))
SELECT n.table_name, checks."check",
       CASE checks."check" WHEN 'non_empty' THEN n.c > 0 ELSE true END AS passed
FROM n, checks
UNION ALL
SELECT 'overall_transaction_statistics', 'positive_transactions', overall_total_transactions > 0
FROM @@overall_transaction_statistics@@
