SELECT segment, risk_level, count(*) AS account_count,
    count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share
FROM (
    SELECT unnest(['all', coalesce('tier ' || tier, 'tier unknown')]) AS segment, risk_level
    FROM account_risk JOIN build_accounts USING (account_id)
)
GROUP BY segment, risk_level
