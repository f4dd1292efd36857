SELECT entry_id, account_id, ts, amount, sender_bank
FROM period_entries
WHERE is_repay AND coalesce(sender_bank, '') NOT ILIKE '%home bank%'
