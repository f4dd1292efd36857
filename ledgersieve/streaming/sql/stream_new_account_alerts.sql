SELECT 'new_account_outflow_flag' AS flag_name, entry_id, account_id, ts, amount, created_at,
    NULL::DECIMAL(28, 2) AS early_total
FROM load_transactions
WHERE category = 'Outflow' AND amount >= 50000 AND ts <= created_at + INTERVAL 24 HOUR
UNION ALL
SELECT 'flag_early_50m_inflow', entry_id, account_id, ts, amount, created_at,
    (sum(amount) OVER (PARTITION BY account_id))::DECIMAL(28, 2) AS early_total
FROM load_transactions
WHERE category = 'Inflow' AND sender_name IS DISTINCT FROM 'Home Org' AND ts <= created_at + INTERVAL 48 HOUR
QUALIFY early_total >= 50000000
