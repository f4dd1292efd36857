WITH payments AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, entry_id) AS place
    FROM period_entries
    WHERE is_out AND amount BETWEEN 1000000 AND 5000000
), members AS (
    SELECT m.entry_id, m.account_id, m.ts, m.amount, m.receiver_account, e.place AS closing_place,
        (sum(m.amount) OVER frame)::DECIMAL(28, 2) AS window_total
    FROM payments e JOIN payments m
        ON m.account_id = e.account_id AND m.place <= e.place AND m.ts >= e.ts - INTERVAL 7 DAY
    WINDOW frame AS (PARTITION BY e.entry_id)
    QUALIFY window_total >= 10000000
        AND bool_and(m.receiver_account IS NOT DISTINCT FROM e.receiver_account) OVER frame
)
SELECT * EXCLUDE (closing_place) FROM members
QUALIFY closing_place = min(closing_place) OVER (PARTITION BY account_id)
