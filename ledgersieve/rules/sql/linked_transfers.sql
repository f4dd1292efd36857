WITH credits AS (
    SELECT list_prepend(c.entry_id, list(p.entry_id)) AS ids
    FROM period_entries c
    JOIN period_entries p ON p.bvn = c.bvn AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
    JOIN build_accounts r ON r.account_id = p.receiver_account AND r.bvn = p.bvn
    WHERE c.category = 'Inflow' AND p.category = 'Outflow'
    GROUP BY c.bvn, c.ts, c.entry_id
    HAVING count(DISTINCT p.receiver_account) >= 2
    QUALIFY row_number() OVER (PARTITION BY c.bvn ORDER BY c.ts, c.entry_id) = 1
)
SELECT entry_id, account_id, ts, amount, bvn, lower(category) AS role
FROM period_entries
WHERE entry_id IN (SELECT unnest(ids) FROM credits)
