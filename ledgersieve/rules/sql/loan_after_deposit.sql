SELECT entry_id, account_id, ts, amount, if(is_loan, 'loan', 'deposit') AS role
FROM period_entries
WHERE entry_id IN (
    SELECT unnest([d.entry_id, l.entry_id])
    FROM period_entries d JOIN period_entries l
        ON l.account_id = d.account_id AND l.ts > d.ts AND l.ts <= d.ts + INTERVAL 24 HOUR
    WHERE d.is_in AND d.amount >= 1000000 AND l.is_loan
)
