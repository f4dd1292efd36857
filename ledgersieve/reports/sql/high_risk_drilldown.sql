SELECT row_number() OVER (ORDER BY round(risk_score, 9) DESC NULLS LAST, entry_id)::INT AS risk_rank,
    entry_id, r.account_id, r.ts, r.amount, receiver_account, risk_score, risk_level, flags
FROM transaction_risk r
JOIN period_entries USING (entry_id)
JOIN (
    SELECT entry_id, string_agg(flag_name, ',' ORDER BY flag_name) AS flags FROM rule_hits GROUP BY entry_id
) USING (entry_id)
QUALIFY risk_rank <= 100
