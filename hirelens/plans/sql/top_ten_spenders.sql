-- The ten biggest spenders of the top-users snapshot; ties by renter key.
SELECT first_name, last_name, email, total_spending
FROM @@top_users_by_spending@@
ORDER BY total_spending DESC NULLS LAST, user_id ASC NULLS LAST, first_name ASC NULLS LAST,
         last_name ASC NULLS LAST, email ASC NULLS LAST, is_active ASC NULLS LAST,
         creation_date ASC NULLS LAST
LIMIT 10
