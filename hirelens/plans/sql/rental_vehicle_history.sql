-- All records of each rental's vehicle, of which the best one stays.
WITH r AS (SELECT *, row_number() OVER () AS row_no FROM @@_timed_rentals@@),
v AS (
    SELECT vehicle_id, vehicle_type,
           CASE WHEN regexp_full_match(last_update_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(last_update_timestamp, 'T', ' ') AS TIMESTAMP) END AS t
    FROM fleet_vehicles
), c AS (
    SELECT *, start IS NOT NULL AND (t IS NULL OR t <= start) AS earlier FROM r JOIN v USING (vehicle_id)
)
SELECT rental_id, vehicle_id, start AS rental_start_time, cents / 100 AS total_amount, vehicle_type, t AS record_time
FROM c
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY earlier DESC, CASE WHEN earlier THEN t END DESC NULLS LAST,
                           t NULLS FIRST, vehicle_type DESC NULLS LAST) = 1
