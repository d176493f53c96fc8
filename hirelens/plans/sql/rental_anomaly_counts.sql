-- Rental rows that carry suspicious values, one row per check.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP) END AS s,
           CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_end_time, 'T', ' ') AS TIMESTAMP) END AS e
    FROM rental_txns
)
SELECT 'unparsable_start' AS "check", count(*) FILTER (WHERE rental_start_time <> '' AND s IS NULL) AS row_count FROM t
UNION ALL SELECT 'unparsable_end', count(*) FILTER (WHERE rental_end_time <> '' AND e IS NULL) FROM t
UNION ALL SELECT 'negative_duration', count(*) FILTER (WHERE e < s) FROM t
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE NOT isnan(total_amount) AND total_amount < 0) FROM t
UNION ALL SELECT 'zero_amount', count(*) FILTER (WHERE NOT isnan(total_amount) AND total_amount = 0) FROM t
UNION ALL SELECT 'unknown_pickup', count(*) FROM rental_txns r
    WHERE pickup_location IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM rental_locations l WHERE l.location_id = r.pickup_location)
UNION ALL SELECT 'unknown_dropoff', count(*) FROM rental_txns r
    WHERE dropoff_location IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM rental_locations l WHERE l.location_id = r.dropoff_location)
UNION ALL SELECT 'unknown_vehicle', count(*) FROM rental_txns r
    WHERE coalesce(vehicle_id <> '', false)
      AND NOT EXISTS (SELECT 1 FROM fleet_vehicles v WHERE v.vehicle_id = r.vehicle_id)
UNION ALL SELECT 'unknown_user', count(*) FROM rental_txns r
    WHERE coalesce(user_id <> '', false)
      AND NOT EXISTS (SELECT 1 FROM renters u WHERE u.user_id = r.user_id)
