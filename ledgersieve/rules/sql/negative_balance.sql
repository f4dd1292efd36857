SELECT entry_id, account_id, ts, amount, balance FROM period_entries WHERE balance < 0
