-- The pickup location with the highest revenue; ties by the table key.
SELECT location_name, pickup_city AS city, pickup_state AS state, total_revenue_at_location
FROM @@location_performance@@
ORDER BY total_revenue_at_location DESC NULLS LAST, pickup_state ASC NULLS LAST,
         pickup_city ASC NULLS LAST, location_id ASC NULLS LAST, location_name ASC NULLS LAST
LIMIT 1
