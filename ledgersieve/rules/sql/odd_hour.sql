SELECT entry_id, account_id, ts, amount, txn_hour FROM period_entries WHERE is_out AND txn_hour < 5
