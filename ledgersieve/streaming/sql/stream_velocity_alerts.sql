WITH payments AS (SELECT * FROM clean_ledger WHERE category = 'Outflow' AND amount >= 1000000)
SELECT e.entry_id, e.account_id, e.ts, e.amount,
    count(*) AS window_count, sum(m.amount)::DECIMAL(28, 2) AS window_total
FROM payments e JOIN payments m
    ON m.account_id = e.account_id AND m.ts BETWEEN e.ts - INTERVAL 5 MINUTE AND e.ts
WHERE m.ts < e.ts OR m.entry_id <= e.entry_id
GROUP BY ALL
HAVING window_count > 5
