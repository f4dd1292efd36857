SELECT bvn, account_count, count(flag_name)::INT AS flag_count,
    coalesce(sum(weight), 0) / any_value(total_weight) * 100 AS risk_score,
    CASE
        WHEN risk_score >= 30 THEN 'Critical'
        WHEN risk_score >= 10 THEN 'High'
        WHEN risk_score >= 5 THEN 'Medium'
        ELSE 'Low'
    END AS risk_level,
    max_account_score
FROM (
    SELECT bvn, count(*) AS account_count, max(risk_score) AS max_account_score
    FROM build_accounts JOIN account_risk USING (account_id)
    WHERE bvn IS NOT NULL
    GROUP BY bvn
)
LEFT JOIN (SELECT DISTINCT bvn, flag_name FROM build_accounts JOIN account_flags USING (account_id)) USING (bvn)
LEFT JOIN catalogue USING (flag_name)
JOIN catalogue_total ON true
GROUP BY bvn, account_count, max_account_score
