WITH RECURSIVE transfers AS (
    SELECT * FROM internal_payments WHERE amount >= 100000
), chains (entry_id, account_id, ts, amount, hops, reached, last_ts, last_amount) AS (
    SELECT entry_id, account_id, ts, amount, 1, receiver_account, ts, amount FROM transfers
    UNION
    SELECT c.entry_id, c.account_id, c.ts, c.amount, hops + 1, t.receiver_account, t.ts, t.amount
    FROM chains c JOIN transfers t ON t.account_id = reached AND t.ts > last_ts AND t.ts <= c.ts + INTERVAL 7 DAY
    WHERE hops < 6 AND t.amount BETWEEN 0.9 * last_amount::DECIMAL(28, 2) AND last_amount
)
SELECT entry_id, account_id, ts, amount, hops, last_ts AS returned_at
FROM chains
WHERE reached = account_id
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY hops, last_ts) = 1
