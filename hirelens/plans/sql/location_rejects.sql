-- Distinct location rows without id, name, city or state.
SELECT DISTINCT *
FROM rental_locations
WHERE NOT (location_id IS NOT NULL AND coalesce(location_name <> '', false)
      AND coalesce(city <> '', false) AND coalesce(state <> '', false))
