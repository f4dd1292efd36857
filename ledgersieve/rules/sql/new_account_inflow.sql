SELECT entry_id, account_id, ts, amount,
    (sum(amount) OVER (PARTITION BY account_id))::DECIMAL(28, 2) AS early_total
FROM period_entries
WHERE is_in AND coalesce(sender_name != 'Home Org', true) AND ts <= created_at + INTERVAL 48 HOUR
QUALIFY early_total >= 50000000
