-- One statement per level over the fleet facts, then the same group twelve months earlier.
WITH f AS (
    SELECT strftime(rental_start_time, '%Y-%m') AS month, strftime(rental_start_time + INTERVAL 1 YEAR, '%Y-%m') AS next_year,
           pickup_state, pickup_city, pickup_location, pickup_location_name, vehicle_id,
           CAST(round(total_amount * 100) AS BIGINT) AS cents
    FROM @@fleet_rental_facts@@
), m AS (
    SELECT month, next_year, 'total' AS level, NULL AS pickup_state, NULL AS pickup_city, NULL AS location_id,
           NULL AS location_name, sum(cents) AS cents, count(*) AS rentals, count(DISTINCT vehicle_id) AS vehicles
    FROM f GROUP BY ALL
    UNION ALL
    SELECT month, next_year, 'state', pickup_state, NULL, NULL, NULL, sum(cents), count(*), count(DISTINCT vehicle_id)
    FROM f GROUP BY month, next_year, pickup_state
    UNION ALL
    SELECT month, next_year, 'location', pickup_state, pickup_city, pickup_location, pickup_location_name,
           sum(cents), count(*), count(DISTINCT vehicle_id)
    FROM f GROUP BY month, next_year, pickup_state, pickup_city, pickup_location, pickup_location_name
)
SELECT m.month, m.level, m.pickup_state, m.pickup_city, m.location_id, m.location_name,
       CAST(m.cents AS DOUBLE) / 100 AS revenue, m.rentals, m.vehicles AS unique_vehicles,
       CAST(b.cents AS DOUBLE) / 100 AS revenue_year_before, CAST(m.cents - b.cents AS DOUBLE) / 100 AS revenue_change
FROM m LEFT JOIN m b ON b.next_year = m.month AND b.level = m.level
    AND b.pickup_state IS NOT DISTINCT FROM m.pickup_state AND b.pickup_city IS NOT DISTINCT FROM m.pickup_city
    AND b.location_id IS NOT DISTINCT FROM m.location_id AND b.location_name IS NOT DISTINCT FROM m.location_name
