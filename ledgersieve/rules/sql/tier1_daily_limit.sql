SELECT entry_id, account_id, ts, amount,
    (sum(amount) FILTER (status = 'successful' AND ledger_type = 'debit')
        OVER (PARTITION BY account_id, txn_date))::DECIMAL(28, 2) AS day_total
FROM period_entries
WHERE tier = 1
QUALIFY day_total > 50000
