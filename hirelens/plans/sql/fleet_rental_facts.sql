-- Fleet-valid rentals with vehicle type, pickup and dropoff attributes and duration.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP) END AS s,
           CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_end_time, 'T', ' ') AS TIMESTAMP) END AS e
    FROM rental_txns
    WHERE coalesce(rental_id <> '', false) AND coalesce(vehicle_id <> '', false)
      AND coalesce(rental_start_time <> '', false) AND coalesce(rental_end_time <> '', false)
      AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
)
SELECT t.rental_id, t.user_id, t.vehicle_id, v.vehicle_type,
       t.pickup_location, p.location_name AS pickup_location_name, p.city AS pickup_city, p.state AS pickup_state,
       t.dropoff_location, d.location_name AS dropoff_location_name, d.city AS dropoff_city, d.state AS dropoff_state,
       t.s AS rental_start_time, t.e AS rental_end_time,
       CAST(TRY_CAST(t.total_amount AS DECIMAL(12, 2)) AS DOUBLE) AS total_amount,
       CAST(CAST(floor(epoch(t.e)) AS BIGINT) - CAST(floor(epoch(t.s)) AS BIGINT) AS DOUBLE) / 3600.0
           AS rental_duration_hours,
       strftime(timezone('UTC', now()), '%Y-%m-%d') AS execution_date
FROM t
JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
LEFT JOIN rental_locations p ON t.pickup_location = p.location_id
LEFT JOIN rental_locations d ON t.dropoff_location = d.location_id
