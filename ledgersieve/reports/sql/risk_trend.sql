SELECT ts::DATE AS txn_date, risk_level, count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS txn_value,
    count(DISTINCT account_id) AS account_count
FROM transaction_risk
GROUP BY ALL
