SELECT entry_id, account_id, ts, amount, balance, wallet, category, ledger_type,
    receiver_account, receiver_bank, sender_account, sender_bank, created_at, tier
FROM load_transactions
