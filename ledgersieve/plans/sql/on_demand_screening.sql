SELECT DATE '2026-01-05' AS run_date, c.* EXCLUDE (txn_date, txn_hour),
    count(*) FILTER (flag_name = 'negative_balance_flag') > 0 AS negative_balance_flag,
    count(*) FILTER (flag_name = 'round_figure_flag') > 0 AS round_figure_flag,
    count(*) FILTER (flag_name = 'tier1_daily_limit_flag') > 0 AS tier1_daily_limit_flag,
    count(*) FILTER (flag_name = 'tier1_balance_limit_flag') > 0 AS tier1_balance_limit_flag,
    count(*) FILTER (flag_name = 'flag_odd_hour') > 0 AS flag_odd_hour,
    count(*) FILTER (flag_name = 'flag_high_velocity') > 0 AS flag_high_velocity,
    count(*) FILTER (flag_name = 'weekly_flag_structuring') > 0 AS weekly_flag_structuring,
    count(*) FILTER (flag_name = 'flag_structured_transfer') > 0 AS flag_structured_transfer,
    count(*) FILTER (flag_name = 'flag_high_value_spike_inflows') > 0 AS flag_high_value_spike_inflows,
    count(*) FILTER (flag_name = 'flag_early_repayment') > 0 AS flag_early_repayment,
    count(*) FILTER (flag_name = 'flag_txn_surge') > 0 AS flag_txn_surge,
    count(*) FILTER (flag_name = 'single_trans_flag') > 0 AS single_trans_flag,
    count(*) FILTER (flag_name = 'flag_early_50m_inflow') > 0 AS flag_early_50m_inflow,
    count(*) FILTER (flag_name = 'new_account_outflow_flag') > 0 AS new_account_outflow_flag,
    count(*) FILTER (flag_name = 'flag_rapid_turnover') > 0 AS flag_rapid_turnover,
    count(*) FILTER (flag_name = 'flag_duplicate_debit') > 0 AS flag_duplicate_debit,
    count(*) FILTER (flag_name = 'flag_third_party_repayment') > 0 AS flag_third_party_repayment,
    count(*) FILTER (flag_name = 'flag_structured_linked_outflow') > 0 AS flag_structured_linked_outflow,
    count(*) FILTER (flag_name = 'flag_suspicious_rapid_cashout') > 0 AS flag_suspicious_rapid_cashout,
    count(*) FILTER (flag_name = 'flag_high_student_withdrawal') > 0 AS flag_high_student_withdrawal,
    count(*) FILTER (flag_name = 'flag_shared_receiver') > 0 AS flag_shared_receiver,
    count(*) FILTER (flag_name = 'flag_loan_after_deposit') > 0 AS flag_loan_after_deposit,
    count(*) FILTER (flag_name = 'flag_structured_loan_withdrawal') > 0 AS flag_structured_loan_withdrawal,
    risk_score, risk_level
FROM clean_ledger c JOIN transaction_risk USING (entry_id) LEFT JOIN rule_hits USING (entry_id)
GROUP BY ALL
