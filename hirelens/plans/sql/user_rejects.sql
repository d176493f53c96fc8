-- Distinct renter rows missing a required attribute.
SELECT DISTINCT *
FROM renters
WHERE NOT (coalesce(user_id <> '', false) AND coalesce(first_name <> '', false)
      AND coalesce(last_name <> '', false) AND coalesce(email <> '', false)
      AND coalesce(creation_date <> '', false))
