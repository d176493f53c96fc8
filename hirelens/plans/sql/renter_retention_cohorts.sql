-- Renters by month of first rental, and how many of them rent in each month up to the latest.
WITH active AS (
    SELECT DISTINCT user_id, year(start) * 12 + month(start) - 1 AS m FROM @@_known_renter_rentals@@ WHERE start IS NOT NULL
), firsts AS (
    SELECT user_id, min(m) AS c FROM active GROUP BY user_id
), sizes AS (
    SELECT c, count(*) AS cohort_size FROM firsts GROUP BY c
), grid AS (
    SELECT c, cohort_size, unnest(range(c, (SELECT max(m) FROM active) + 1)) AS m FROM sizes
), counts AS (
    SELECT c, m, count(*) AS n FROM firsts JOIN active USING (user_id) GROUP BY c, m
)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, CAST(m - c AS INTEGER) AS months_since_first,
       cohort_size, coalesce(n, 0) AS active_renters, coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN counts USING (c, m)
