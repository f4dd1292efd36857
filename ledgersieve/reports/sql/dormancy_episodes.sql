WITH wakings AS (
    SELECT entry_id, account_id, ts,
        lag(ts) OVER (PARTITION BY account_id ORDER BY ts, entry_id) AS previous_ts,
        (txn_date - previous_ts::DATE)::INT AS gap_days
    FROM clean_ledger
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY gap_days > 180
)
SELECT w.*, coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS week_outflow
FROM wakings w LEFT JOIN marked_transactions p
    ON p.is_out AND p.account_id = w.account_id AND p.ts BETWEEN w.ts AND w.ts + INTERVAL 7 DAY
GROUP BY ALL
