SELECT account_id, count(flag_name)::INT AS flag_count,
    coalesce(sum(weight), 0) / any_value(total_weight) * 100 AS risk_score,
    CASE
        WHEN risk_score >= 30 THEN 'Critical'
        WHEN risk_score >= 10 THEN 'High'
        WHEN risk_score >= 5 THEN 'Medium'
        ELSE 'Low'
    END AS risk_level
FROM build_accounts
LEFT JOIN account_flags USING (account_id)
LEFT JOIN catalogue USING (flag_name)
JOIN catalogue_total ON true
GROUP BY account_id
