-- The customer job's two latest reject sets.
SELECT 'users' AS dataset, 'users' AS relative_path, count(*) AS row_count FROM @@user_rejects@@
UNION ALL SELECT 'rentals', 'rentals', count(*) FROM @@customer_rental_rejects@@
