-- Customer-valid rentals of users with a valid renter row, each once per stored rental row.
SELECT user_id, CAST(TRY_CAST(total_amount AS DECIMAL(12, 2)) * 100 AS BIGINT) AS cents,
       CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP) END AS start
FROM rental_txns
WHERE rental_id <> '' AND user_id <> '' AND vehicle_id <> '' AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND user_id IN (SELECT user_id FROM renters
                  WHERE user_id <> '' AND first_name <> '' AND last_name <> '' AND email <> '' AND creation_date <> '')
