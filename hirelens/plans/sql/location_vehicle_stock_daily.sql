-- Every vehicle at every midnight: held or not, and its latest return.
WITH h AS (SELECT DISTINCT rental_id, vehicle_id, dropoff_location, s, e FROM @@_timed_rentals@@
           WHERE e > s AND vehicle_id IN (SELECT vehicle_id FROM fleet_vehicles)),
days AS (SELECT CAST(d AS DATE) AS day, CAST(epoch(d + INTERVAL 1 DAY) AS BIGINT) AS midnight
         FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)),
state AS (
    SELECT vehicle_id, day, bool_or(e > midnight) AS held,
           max(CASE WHEN e <= midnight THEN {'e': e, 'r': rental_id, 'd': dropoff_location} END) AS latest
    FROM h JOIN days ON s <= midnight GROUP BY vehicle_id, day
), standing AS (
    SELECT latest.d AS location_id, day, count(*) AS n FROM state WHERE NOT held AND latest IS NOT NULL GROUP BY ALL
)
SELECT location_id, day, coalesce(n, 0) AS vehicles_standing
FROM (SELECT DISTINCT location_id FROM rental_locations WHERE location_id IS NOT NULL) CROSS JOIN days
LEFT JOIN standing USING (location_id, day)
