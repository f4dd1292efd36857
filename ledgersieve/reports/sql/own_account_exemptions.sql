WITH shortened AS (
    SELECT o.account_id AS own_account, e.* REPLACE (
        to_own_account AND receiver_account != o.account_id AS to_own_account,
        from_own_account AND sender_account != o.account_id AS from_own_account
    )
    FROM period_entries e JOIN own_accounts o ON true
), cashouts AS (
    SELECT c.own_account, [c.entry_id, p.entry_id] AS ids
    FROM shortened c JOIN shortened p
        ON p.own_account = c.own_account AND p.account_id = c.account_id
        AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
    WHERE c.is_in AND c.amount > 5000000 AND c.tier = 3 AND NOT c.from_own_account
        AND c.created_at >= (SELECT max(ts) - INTERVAL 30 DAY FROM period_entries)
        AND p.is_out AND NOT p.to_own_account
    QUALIFY sum(p.amount) OVER (PARTITION BY c.own_account, c.entry_id)
        >= 0.9 * c.amount::DECIMAL(28, 2)
), hits AS (
    SELECT own_account, 'flag_suspicious_rapid_cashout' AS flag_name, unnest(ids) AS entry_id
    FROM cashouts
    UNION
    SELECT own_account, 'flag_shared_receiver', entry_id
    FROM shortened
    WHERE is_out AND amount >= 100000 AND receiver_bank != 'Home Bank' AND NOT to_own_account
    QUALIFY count(DISTINCT account_id) OVER (PARTITION BY own_account, receiver_account) >= 5
    UNION
    SELECT own_account, 'flag_structured_loan_withdrawal', entry_id
    FROM shortened p
    WHERE is_out AND receiver_bank != 'Home Bank' AND NOT to_own_account AND EXISTS (
        SELECT 1 FROM period_entries l
        WHERE l.is_loan AND l.account_id = p.account_id
            AND l.ts < p.ts AND l.ts >= p.ts - INTERVAL 7 DAY
    )
    QUALIFY count(DISTINCT account_id) OVER (PARTITION BY own_account, receiver_account) >= 2
)
SELECT own_account, flag_name, entry_id, account_id, ts, amount,
    account_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM rule_hits r WHERE r.flag_name = h.flag_name AND r.account_id = e.account_id
    ) AS new_for_account
FROM hits h JOIN period_entries e USING (entry_id) ANTI JOIN rule_hits USING (flag_name, entry_id)
