-- The flags that the rules raise.
SELECT unnest([
    'negative_balance_flag',
    'round_figure_flag',
    'tier1_daily_limit_flag',
    'tier1_balance_limit_flag',
    'flag_odd_hour',
    'dormant_activity_flag',
    'flag_high_velocity',
    'weekly_flag_structuring',
    'flag_structured_transfer',
    'flag_high_value_spike_inflows',
    'flag_early_repayment',
    'linked_bvn_flag',
    'flag_txn_surge',
    'single_trans_flag',
    'flag_early_50m_inflow',
    'new_account_outflow_flag',
    'flag_rapid_turnover',
    'flag_duplicate_debit',
    'flag_third_party_repayment',
    'flag_structured_linked_outflow',
    'flag_suspicious_rapid_cashout',
    'flag_high_student_withdrawal',
    'flag_shared_receiver',
    'flag_loan_after_deposit',
    'flag_structured_loan_withdrawal'
]) AS flag_name
