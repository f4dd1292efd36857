SELECT entry_id, account_id, ts, amount, receiver_account,
    count(DISTINCT account_id) OVER (PARTITION BY receiver_account) AS borrower_count
FROM period_entries p
WHERE is_out AND receiver_account IS NOT NULL AND NOT to_own_account AND receiver_bank != 'Home Bank'
    AND EXISTS (
        SELECT 1 FROM period_entries l
        WHERE l.is_loan AND l.account_id = p.account_id AND l.ts < p.ts AND l.ts >= p.ts - INTERVAL 7 DAY
    )
QUALIFY borrower_count >= 2
