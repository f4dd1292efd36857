SELECT entry_id, account_id, ts, amount, status, category, is_out, is_in, is_loan, is_repay, txn_limit
FROM period_entries
