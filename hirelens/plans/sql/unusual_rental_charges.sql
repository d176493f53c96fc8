-- Quartiles as the smallest amounts with enough charges at or below them.
WITH charges AS (
    SELECT DISTINCT rental_id, vehicle_type, CAST((e - s + 86399) // 86400 AS INTEGER) AS rental_days, cents
    FROM @@_timed_rentals@@ JOIN fleet_vehicles USING (vehicle_id) WHERE e > s
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY vehicle_type, rental_days ORDER BY cents) AS upto,
           count(*) OVER (PARTITION BY vehicle_type, rental_days) AS n FROM charges
), limits AS (
    SELECT *, min(CASE WHEN upto * 4 >= n THEN cents END) OVER g AS q1,
           min(CASE WHEN upto * 2 >= n THEN cents END) OVER g AS q2,
           min(CASE WHEN upto * 4 >= n * 3 THEN cents END) OVER g AS q3
    FROM ranked WINDOW g AS (PARTITION BY vehicle_type, rental_days)
)
SELECT rental_id, vehicle_type, rental_days, cents / 100 AS total_amount, q2 / 100 AS median_amount
FROM limits WHERE 2 * (q1 - cents) > 3 * (q3 - q1) OR 2 * (cents - q3) > 3 * (q3 - q1)
