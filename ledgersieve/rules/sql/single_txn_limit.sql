SELECT entry_id, account_id, ts, amount, txn_limit FROM period_entries WHERE is_out AND amount > txn_limit
