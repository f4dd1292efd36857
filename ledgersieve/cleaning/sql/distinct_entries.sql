-- Every ledger entry once.
SELECT DISTINCT *, abs(signed_amount) AS amount FROM ledger
