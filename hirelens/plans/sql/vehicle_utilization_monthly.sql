-- Time covered between neighbouring start and end times of a vehicle, per month.
WITH h AS @@_valid_hires@@,
months AS (
    SELECT m, CAST(epoch(m) AS BIGINT) AS ms, CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) AS me
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)
), parts AS (
    SELECT DISTINCT vehicle_id, m, greatest(s, ms) AS s, least(e, me) AS e FROM h JOIN months ON s < me AND e > ms
), edges AS (
    SELECT vehicle_id, m, s AS t, 1 AS d FROM parts UNION ALL SELECT vehicle_id, m, e, -1 FROM parts
), steps AS (
    SELECT vehicle_id, m, t, sum(sum(d)) OVER (PARTITION BY vehicle_id, m ORDER BY t) AS open,
           lead(t) OVER (PARTITION BY vehicle_id, m ORDER BY t) AS next
    FROM edges GROUP BY vehicle_id, m, t
), hired AS (
    SELECT vehicle_id, m, sum(next - t) AS seconds FROM steps WHERE open > 0 GROUP BY vehicle_id, m
)
SELECT v.vehicle_id, strftime(m, '%Y-%m') AS month, coalesce(seconds, 0) / 3600.0 AS rented_hours,
       coalesce(seconds, 0) / (me - ms) AS utilization
FROM (SELECT DISTINCT vehicle_id FROM fleet_vehicles WHERE vehicle_id <> '') v
CROSS JOIN months LEFT JOIN hired USING (vehicle_id, m)
