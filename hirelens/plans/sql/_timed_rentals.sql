-- Every fleet-valid rental row with its parsed times, whole epoch seconds and cents.
SELECT *, CAST(floor(epoch(start)) AS BIGINT) AS s, CAST(floor(epoch(stop)) AS BIGINT) AS e FROM (
    SELECT rental_id, vehicle_id, dropoff_location, CAST(TRY_CAST(total_amount AS DECIMAL(12, 2)) * 100 AS BIGINT) AS cents,
           CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP) END AS start,
           CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_end_time, 'T', ' ') AS TIMESTAMP) END AS stop
    FROM rental_txns
    WHERE rental_id <> '' AND vehicle_id <> '' AND rental_start_time <> '' AND rental_end_time <> ''
      AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount))
