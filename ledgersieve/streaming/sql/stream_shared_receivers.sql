SELECT receiver_account, txn_date - age::INT AS window_start,
    count(DISTINCT account_id) AS sender_count, count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS txn_value
FROM (
    SELECT *, unnest(range(7)) AS age
    FROM marked_transactions
    WHERE category = 'Outflow' AND amount >= 100000 AND receiver_bank != 'Home Bank'
        AND NOT to_own_account AND account_id IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ALL
HAVING sender_count >= 5
