-- Rental ids on two or more rows: exact re-sent copies versus conflicting versions.
WITH k AS (
    SELECT rental_id, count(*) AS row_count FROM rental_txns
    WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) >= 2
), d AS (
    SELECT rental_id, count(*) AS distinct_row_count
    FROM (SELECT DISTINCT * FROM rental_txns) GROUP BY rental_id
)
SELECT k.rental_id, k.row_count, d.distinct_row_count, d.distinct_row_count > 1 AS conflicting
FROM k JOIN d ON k.rental_id = d.rental_id
