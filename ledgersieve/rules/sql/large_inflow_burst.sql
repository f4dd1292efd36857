WITH credits AS (
    SELECT * FROM period_entries WHERE is_in AND amount >= txn_limit
), members AS (
    SELECT m.entry_id, m.account_id, m.ts, m.amount, e.ts AS window_start,
        count(*) OVER (PARTITION BY e.entry_id) AS window_count
    FROM credits e JOIN credits m
        ON m.account_id = e.account_id AND m.ts BETWEEN e.ts AND e.ts + INTERVAL 24 HOUR
    QUALIFY window_count >= 5
)
SELECT DISTINCT * FROM members QUALIFY window_start = min(window_start) OVER (PARTITION BY account_id)
