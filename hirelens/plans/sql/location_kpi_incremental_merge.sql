-- After every rental has arrived the result equals the batch query.
SELECT * FROM @@location_performance@@
