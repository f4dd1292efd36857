WITH payments AS (
    SELECT e.*, risk_level,
        entry_id IN (SELECT entry_id FROM rule_hits) AS is_flagged,
        count(*) OVER (PARTITION BY receiver_account, receiver_name) AS name_uses
    FROM period_entries e LEFT JOIN account_risk USING (account_id)
    WHERE is_out AND receiver_account IS NOT NULL
)
SELECT receiver_account,
    first(receiver_name ORDER BY name_uses DESC, receiver_name) AS receiver_name,
    count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS txn_value,
    count(DISTINCT account_id) AS sender_count,
    count(DISTINCT account_id) FILTER (risk_level IN ('High', 'Critical')) AS risky_senders,
    coalesce(sum(amount) FILTER (is_flagged), 0)::DECIMAL(28, 2) AS flagged_value
FROM payments
GROUP BY receiver_account
