WITH RECURSIVE transfers AS (
    SELECT * FROM internal_payments WHERE amount >= 100000
), links (near, far) AS (
    SELECT account_id, receiver_account FROM transfers
    UNION SELECT receiver_account, account_id FROM transfers
    UNION SELECT a.account_id, b.account_id FROM build_accounts a JOIN build_accounts b USING (bvn)
), labels (account_id, ring_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM build_accounts
    UNION ALL
    SELECT far, min(l.ring_id)
    FROM labels l JOIN links ON near = l.account_id JOIN recurring.labels known ON known.account_id = far
    WHERE l.ring_id < known.ring_id
    GROUP BY far
)
SELECT account_id, ring_id, count(*) OVER ring AS ring_size,
    coalesce(sum(sent) OVER ring, 0)::DECIMAL(28, 2) AS ring_value
FROM labels LEFT JOIN (SELECT account_id, sum(amount) AS sent FROM transfers GROUP BY ALL) USING (account_id)
WINDOW ring AS (PARTITION BY ring_id)
