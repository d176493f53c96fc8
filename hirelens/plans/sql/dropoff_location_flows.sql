-- Rentals, revenue and mean hours per (pickup, dropoff) location pair of the fleet facts.
WITH valid AS (
    SELECT vehicle_id, pickup_location, dropoff_location,
           TRY_CAST(total_amount AS DECIMAL(12, 2)) AS amt,
           CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP) END AS s,
           CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_end_time, 'T', ' ') AS TIMESTAMP) END AS e
    FROM rental_txns
    WHERE coalesce(rental_id <> '', false) AND coalesce(vehicle_id <> '', false)
      AND coalesce(rental_start_time <> '', false) AND coalesce(rental_end_time <> '', false)
      AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
), facts AS (
    SELECT r.pickup_location, p.location_name AS pickup_location_name, p.city AS pickup_city,
           p.state AS pickup_state, r.dropoff_location, d.location_name AS dropoff_location_name,
           d.city AS dropoff_city, d.state AS dropoff_state, r.amt,
           CAST(floor(epoch(r.e)) AS BIGINT) - CAST(floor(epoch(r.s)) AS BIGINT) AS dur
    FROM valid r
    JOIN fleet_vehicles v ON r.vehicle_id = v.vehicle_id
    LEFT JOIN rental_locations p ON r.pickup_location = p.location_id
    LEFT JOIN rental_locations d ON r.dropoff_location = d.location_id
)
SELECT pickup_location, pickup_location_name, pickup_city, pickup_state,
       dropoff_location, dropoff_location_name, dropoff_city, dropoff_state,
       strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date,
       count(*) AS total_rentals,
       CAST(sum(amt) AS DOUBLE) AS total_revenue,
       CAST(sum(dur) AS DOUBLE) / NULLIF(count(dur), 0) / 3600.0 AS avg_rental_duration_hours
FROM facts
GROUP BY pickup_location, pickup_location_name, pickup_city, pickup_state,
         dropoff_location, dropoff_location_name, dropoff_city, dropoff_state
