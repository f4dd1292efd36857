SELECT c.*, created_at, tier FROM clean_ledger c LEFT JOIN build_accounts a ON a.account_id = c.account_id
