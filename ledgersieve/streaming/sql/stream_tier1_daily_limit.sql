SELECT account_id, txn_date, count(*) AS debit_count, sum(amount)::DECIMAL(28, 2) AS day_total,
    min(ts) FILTER (so_far > 50000) AS breached_at
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY account_id, txn_date ORDER BY ts, entry_id) AS so_far
    FROM load_transactions
    WHERE tier = 1 AND ledger_type = 'debit' AND ts IS NOT NULL
)
GROUP BY ALL
HAVING day_total > 50000
