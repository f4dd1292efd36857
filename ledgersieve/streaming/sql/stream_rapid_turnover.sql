SELECT c.entry_id, c.account_id, c.ts, c.amount,
    count(*) AS outflow_count, sum(p.amount)::DECIMAL(28, 2) AS outflow_total
FROM clean_ledger c JOIN clean_ledger p
    ON p.account_id = c.account_id AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 5 MINUTE
WHERE c.category = 'Inflow' AND c.amount >= 5000000 AND p.category = 'Outflow'
GROUP BY ALL
HAVING outflow_total >= 0.9 * any_value(c.amount)::DECIMAL(28, 2)
