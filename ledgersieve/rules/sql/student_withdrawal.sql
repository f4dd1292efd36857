SELECT entry_id, account_id, ts, amount
FROM period_entries
WHERE is_out AND amount >= 1000000 AND business_line = 'student'
