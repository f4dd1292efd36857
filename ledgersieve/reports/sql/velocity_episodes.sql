WITH payments AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, entry_id) AS place
    FROM marked_transactions
    WHERE is_out AND amount >= 1000000 AND ts IS NOT NULL
), bursts AS (
    SELECT a.account_id, a.place,
        coalesce(a.place - lag(a.place) OVER (PARTITION BY a.account_id ORDER BY a.place) > 5, true) AS is_apart
    FROM payments a JOIN payments b ON b.account_id = a.account_id AND b.place = a.place + 5
    WHERE b.ts <= a.ts + INTERVAL 5 MINUTE
), numbered AS (
    SELECT *, sum(is_apart::INT) OVER (PARTITION BY account_id ORDER BY place) AS episode FROM bursts
), members AS (
    SELECT DISTINCT episode, p.account_id, p.place, p.entry_id, p.ts, p.amount
    FROM numbered b JOIN payments p ON p.account_id = b.account_id AND p.place BETWEEN b.place AND b.place + 5
)
SELECT arg_min(entry_id, place) AS first_entry_id, account_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS txn_value
FROM members
GROUP BY account_id, episode
