WITH members AS (
    SELECT m.entry_id, m.account_id, m.ts, m.amount, m.receiver_account, e.ts AS window_start,
        count(*) OVER (PARTITION BY e.entry_id) AS window_count
    FROM period_entries e JOIN period_entries m
        ON m.account_id = e.account_id AND m.receiver_account = e.receiver_account
        AND m.amount = e.amount AND m.ts BETWEEN e.ts AND e.ts + INTERVAL 5 MINUTE
    WHERE e.is_out AND m.is_out
    QUALIFY window_count >= 3
)
SELECT DISTINCT * FROM members
QUALIFY window_start = min(window_start) OVER (PARTITION BY account_id, receiver_account, amount)
