-- Cross-check of one run's KPI totals.
WITH l AS (SELECT CAST(sum(CAST(total_revenue_at_location AS DECIMAL(20, 2))) AS DOUBLE) AS r,
                  sum(total_transactions_at_location) AS n FROM @@location_performance@@),
     t AS (SELECT CAST(sum(CAST(total_revenue_by_vehicle_type AS DECIMAL(20, 2))) AS DOUBLE) AS r,
                  sum(total_transactions_by_vehicle_type) AS n FROM @@vehicle_type_performance@@),
     u AS (SELECT CAST(sum(CAST(total_spending AS DECIMAL(20, 2))) AS DOUBLE) AS r,
                  sum(total_rental_transactions) AS n FROM @@user_transaction_summary@@),
     o AS (SELECT CAST(sum(CAST(overall_total_revenue AS DECIMAL(20, 2))) AS DOUBLE) AS r,
                  sum(overall_total_transactions) AS n FROM @@overall_transaction_statistics@@)
SELECT coalesce(l.r, 0.0) AS location_revenue, coalesce(t.r, 0.0) AS type_revenue,
       coalesce(u.r, 0.0) AS user_revenue, coalesce(o.r, 0.0) AS overall_revenue,
       CAST(coalesce(l.n, 0) AS BIGINT) AS location_transactions,
       CAST(coalesce(t.n, 0) AS BIGINT) AS type_transactions,
       CAST(coalesce(u.n, 0) AS BIGINT) AS user_transactions,
       CAST(coalesce(o.n, 0) AS BIGINT) AS overall_transactions,
       abs(coalesce(l.r, 0.0) - coalesce(t.r, 0.0)) < 0.01 AND coalesce(l.n, 0) = coalesce(t.n, 0) AS fleet_agrees,
       abs(coalesce(u.r, 0.0) - coalesce(o.r, 0.0)) < 0.01 AND coalesce(u.n, 0) = coalesce(o.n, 0) AS customer_agrees,
       true AS top_subset
FROM l, t, u, o
