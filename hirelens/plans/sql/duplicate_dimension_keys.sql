-- Dimension keys held by two or more rows, with the number of distinct whole rows.
WITH vk AS (
    SELECT vehicle_id AS k, count(*) AS row_count FROM fleet_vehicles
    WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) >= 2
), vd AS (
    SELECT vehicle_id AS k, count(*) AS distinct_row_count
    FROM (SELECT DISTINCT * FROM fleet_vehicles) GROUP BY vehicle_id
), lk AS (
    SELECT location_id AS k, count(*) AS row_count FROM rental_locations
    WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) >= 2
), ld AS (
    SELECT location_id AS k, count(*) AS distinct_row_count
    FROM (SELECT DISTINCT * FROM rental_locations) GROUP BY location_id
), uk AS (
    SELECT user_id AS k, count(*) AS row_count FROM renters
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
), ud AS (
    SELECT user_id AS k, count(*) AS distinct_row_count
    FROM (SELECT DISTINCT * FROM renters) GROUP BY user_id
)
SELECT 'fleet_vehicles' AS dataset, vk.k AS key_value, vk.row_count, vd.distinct_row_count
FROM vk JOIN vd ON vk.k = vd.k
UNION ALL
SELECT 'rental_locations', CAST(lk.k AS VARCHAR), lk.row_count, ld.distinct_row_count
FROM lk JOIN ld ON lk.k = ld.k
UNION ALL
SELECT 'renters', uk.k, uk.row_count, ud.distinct_row_count
FROM uk JOIN ud ON uk.k = ud.k
