-- The entries of the default period.
SELECT * FROM marked_transactions WHERE ts BETWEEN TIMESTAMP '2025-10-01' AND TIMESTAMP '2025-12-31'
