SELECT entry_id, account_id, ts, amount, count(*) OVER (PARTITION BY account_id, txn_date) AS day_count
FROM period_entries
WHERE is_out AND amount >= 100000 AND amount % 1000 = 0 AND account_id IS NOT NULL
QUALIFY day_count > 5
