SELECT entry_id, account_id, ts, amount, if(is_loan, 'loan', 'repayment') AS role
FROM period_entries
WHERE entry_id IN (
    SELECT unnest([l.entry_id, r.entry_id])
    FROM period_entries l JOIN period_entries r
        ON r.account_id = l.account_id AND r.ts > l.ts AND r.ts <= l.ts + INTERVAL 7 DAY
    WHERE l.is_loan AND r.is_repay AND r.amount BETWEEN 0.5 * l.amount::DECIMAL(28, 2) AND l.amount
)
