SELECT entry_id, account_id, ts, amount, balance
FROM period_entries
WHERE tier = 1 AND status = 'successful' AND balance > 300000
