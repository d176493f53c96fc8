-- Location performance before and after the rental changes, compared per location.
WITH changed AS @@changed_rentals@@,
before AS @@location_performance@@,
after AS (WITH rental_txns AS (SELECT * FROM changed) SELECT * FROM @@location_performance@@),
both_dates AS (
    SELECT pickup_state, pickup_city, location_id, location_name, total_revenue_at_location AS revenue_before,
           0 AS revenue_after, total_transactions_at_location AS transactions_before, 0 AS transactions_after FROM before
    UNION ALL
    SELECT pickup_state, pickup_city, location_id, location_name, 0, total_revenue_at_location,
           0, total_transactions_at_location FROM after
)
SELECT pickup_state, pickup_city, location_id, location_name,
       sum(revenue_before) AS revenue_before, sum(revenue_after) AS revenue_after,
       round(sum(revenue_after) - sum(revenue_before), 2) AS revenue_change,
       CAST(sum(transactions_before) AS BIGINT) AS transactions_before,
       CAST(sum(transactions_after) AS BIGINT) AS transactions_after
FROM both_dates GROUP BY ALL
