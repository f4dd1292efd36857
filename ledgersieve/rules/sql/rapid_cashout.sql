WITH pairs AS (
    SELECT [c.entry_id, p.entry_id] AS ids
    FROM period_entries c JOIN period_entries p
        ON p.account_id = c.account_id AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
    WHERE c.is_in AND c.amount > 5000000 AND c.tier = 3 AND NOT c.from_own_account
        AND c.created_at >= (SELECT max(ts) - INTERVAL 30 DAY FROM period_entries)
        AND p.is_out AND NOT p.to_own_account
    QUALIFY sum(p.amount) OVER (PARTITION BY c.entry_id) >= 0.9 * c.amount::DECIMAL(28, 2)
)
SELECT entry_id, account_id, ts, amount, lower(category) AS role
FROM period_entries
WHERE entry_id IN (SELECT unnest(ids) FROM pairs)
