-- Every pair of different rentals of a vehicle, kept where their times overlap.
WITH h AS @@_valid_hires@@
SELECT a.vehicle_id, a.rental_id AS first_rental_id, b.rental_id AS second_rental_id,
       max(least(a.e, b.e) - greatest(a.s, b.s)) / 3600.0 AS overlap_hours
FROM h a JOIN h b ON a.vehicle_id = b.vehicle_id AND a.rental_id < b.rental_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL
