-- Time spans of fleet-valid rentals in whole epoch seconds, distinct.
SELECT DISTINCT rental_id, vehicle_id, s, e FROM (
    SELECT rental_id, vehicle_id,
           CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(floor(epoch(TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP))) AS BIGINT) END AS s,
           CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(floor(epoch(TRY_CAST(replace(rental_end_time, 'T', ' ') AS TIMESTAMP))) AS BIGINT) END AS e
    FROM rental_txns
    WHERE rental_id <> '' AND vehicle_id <> '' AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount))
WHERE e > s
