WITH RECURSIVE payments AS (
    SELECT entry_id, account_id, ts, amount, receiver_account FROM period_entries WHERE is_out AND amount >= 100000
), chains (entry_id, reached, arrived, hops, loan_entry_id) AS (
    SELECT entry_id, account_id, ts, 0, entry_id FROM period_entries WHERE is_loan
    UNION ALL
    SELECT p.entry_id, p.receiver_account, p.ts, hops + 1, min(loan_entry_id)
    FROM chains JOIN payments p ON p.account_id = reached AND p.ts > arrived AND p.ts <= arrived + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT payments.*, hops, loan_entry_id
FROM payments JOIN chains USING (entry_id)
QUALIFY hops = min(hops) OVER (PARTITION BY entry_id)
