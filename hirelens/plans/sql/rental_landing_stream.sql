-- Every rental row once, with parsed UTC times and whole-second duration in hours.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_start_time, 'T', ' ') AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(rental_end_time, 'T', ' ') AS TIMESTAMP) END AS end_ts
    FROM rental_txns
)
SELECT *,
       CAST(CAST(floor(epoch(end_ts)) AS BIGINT) - CAST(floor(epoch(start_ts)) AS BIGINT) AS DOUBLE) / 3600.0
           AS rental_duration_hours
FROM t
