SELECT flag_name, entry_id, account_id, ts, amount
FROM (
    SELECT 'negative_balance_flag' AS flag_name, entry_id FROM negative_balance
    UNION ALL SELECT 'round_figure_flag', entry_id FROM round_figure
    UNION ALL SELECT 'tier1_daily_limit_flag', entry_id FROM tier1_daily_limit
    UNION ALL SELECT 'tier1_balance_limit_flag', entry_id FROM tier1_balance_limit
    UNION ALL SELECT 'flag_odd_hour', entry_id FROM odd_hour
    UNION ALL SELECT 'flag_high_velocity', entry_id FROM high_velocity
    UNION ALL SELECT 'weekly_flag_structuring', entry_id FROM structured_outflow
    UNION ALL SELECT 'flag_structured_transfer', entry_id FROM structured_transfers
    UNION ALL SELECT 'flag_high_value_spike_inflows', entry_id FROM large_inflow_burst
    UNION ALL SELECT 'flag_early_repayment', entry_id FROM early_repayment
    UNION ALL SELECT 'flag_txn_surge', entry_id FROM transaction_surge_hybrid
    UNION ALL SELECT 'single_trans_flag', entry_id FROM single_txn_limit
    UNION ALL SELECT 'flag_early_50m_inflow', entry_id FROM new_account_inflow
    UNION ALL SELECT 'new_account_outflow_flag', entry_id FROM new_account_outflow
    UNION ALL SELECT 'flag_rapid_turnover', entry_id FROM rapid_turnover
    UNION ALL SELECT 'flag_duplicate_debit', entry_id FROM duplicate_debit
    UNION ALL SELECT 'flag_third_party_repayment', entry_id FROM third_party_repayment
    UNION ALL SELECT 'flag_structured_linked_outflow', entry_id FROM linked_transfers
    UNION ALL SELECT 'flag_suspicious_rapid_cashout', entry_id FROM rapid_cashout
    UNION ALL SELECT 'flag_high_student_withdrawal', entry_id FROM student_withdrawal
    UNION ALL SELECT 'flag_shared_receiver', entry_id FROM shared_receiver
    UNION ALL SELECT 'flag_loan_after_deposit', entry_id FROM loan_after_deposit
    UNION ALL SELECT 'flag_structured_loan_withdrawal', entry_id FROM loan_funnel
) JOIN period_entries USING (entry_id)
