WITH RECURSIVE flows AS (
    SELECT account_id AS sender, receiver_account, sum(amount)::DOUBLE AS paid
    FROM internal_payments
    WHERE amount > 0
    GROUP BY ALL
), steps (step, account_id, own_score, exposure, sender_count) AS (
    SELECT 0, account_id, coalesce(risk_score, 0), coalesce(risk_score, 0), 0::BIGINT FROM account_risk
    UNION ALL
    SELECT r.step + 1, r.account_id, r.own_score,
        coalesce((r.own_score + sum(paid * s.exposure) / sum(paid)) / 2, r.own_score),
        count(sender)
    FROM steps r LEFT JOIN flows ON receiver_account = r.account_id LEFT JOIN steps s ON s.account_id = sender
    WHERE r.step < 10
    GROUP BY r.step, r.account_id, r.own_score
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 10
