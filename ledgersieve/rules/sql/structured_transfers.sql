WITH payments AS (
    SELECT *,
        first_value(txn_limit) OVER (PARTITION BY account_id, receiver_account ORDER BY ts, entry_id) AS group_limit
    FROM period_entries
    WHERE is_out
), members AS (
    SELECT m.entry_id, m.account_id, m.ts, m.amount, m.receiver_account, e.ts AS window_start,
        (sum(m.amount) OVER frame)::DECIMAL(28, 2) AS window_total
    FROM payments e JOIN payments m
        ON m.account_id = e.account_id AND m.receiver_account = e.receiver_account
        AND m.ts BETWEEN e.ts AND e.ts + INTERVAL 60 MINUTE
    WINDOW frame AS (PARTITION BY e.entry_id)
    QUALIFY count(*) OVER frame >= 3 AND window_total >= e.group_limit
)
SELECT DISTINCT * FROM members
QUALIFY window_start = min(window_start) OVER (PARTITION BY account_id, receiver_account)
