-- Each score from the number of renters with a strictly lower value.
WITH r AS (
    SELECT user_id, CAST(max(start) AS DATE) AS last_rental_date, count(*) AS rental_count, sum(cents) AS cents
    FROM @@_known_renter_rentals@@ GROUP BY user_id
)
SELECT user_id, last_rental_date, rental_count, CAST(cents AS DOUBLE) / 100 AS total_spending,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_rental_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY rental_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER () AS INTEGER) AS spending_score
FROM r
