-- The one stored overall statistics row with its snapshot date.
SELECT *, CAST(execution_date AS DATE) AS date FROM @@overall_transaction_statistics@@
