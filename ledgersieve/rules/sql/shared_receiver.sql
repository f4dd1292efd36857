SELECT entry_id, account_id, ts, amount, receiver_account,
    count(DISTINCT account_id) OVER (PARTITION BY receiver_account) AS sender_count
FROM period_entries
WHERE is_out AND amount >= 100000 AND receiver_bank != 'Home Bank' AND NOT to_own_account
QUALIFY sender_count >= 5
