SELECT entry_id, account_id, ts, amount, created_at
FROM period_entries
WHERE is_out AND amount >= 50000 AND ts <= created_at + INTERVAL 24 HOUR
