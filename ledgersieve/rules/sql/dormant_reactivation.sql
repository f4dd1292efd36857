SELECT account_id, days[2] AS previous_date, days[1] AS last_date, (days[1] - days[2])::INT AS gap_days
FROM (
    SELECT account_id, list(txn_date ORDER BY ts DESC) AS days
    FROM clean_ledger
    WHERE ts <= TIMESTAMP '2025-12-31' AND account_id IS NOT NULL
    GROUP BY account_id
)
WHERE gap_days > 180 AND last_date::TIMESTAMP >= (SELECT min(ts) FROM period_entries)
