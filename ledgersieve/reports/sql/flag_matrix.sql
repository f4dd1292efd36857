SELECT account_id, created_at, tier,
    lower(regexp_replace(business_line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS business_line,
    bvn,
    (count(*) FILTER (flag_name = 'negative_balance_flag'))::TINYINT AS negative_balance_flag,
    (count(*) FILTER (flag_name = 'round_figure_flag'))::TINYINT AS round_figure_flag,
    (count(*) FILTER (flag_name = 'tier1_daily_limit_flag'))::TINYINT AS tier1_daily_limit_flag,
    (count(*) FILTER (flag_name = 'tier1_balance_limit_flag'))::TINYINT AS tier1_balance_limit_flag,
    (count(*) FILTER (flag_name = 'flag_odd_hour'))::TINYINT AS flag_odd_hour,
    (count(*) FILTER (flag_name = 'dormant_activity_flag'))::TINYINT AS dormant_activity_flag,
    (count(*) FILTER (flag_name = 'flag_high_velocity'))::TINYINT AS flag_high_velocity,
    (count(*) FILTER (flag_name = 'weekly_flag_structuring'))::TINYINT AS weekly_flag_structuring,
    (count(*) FILTER (flag_name = 'flag_structured_transfer'))::TINYINT AS flag_structured_transfer,
    (count(*) FILTER (flag_name = 'flag_high_value_spike_inflows'))::TINYINT AS flag_high_value_spike_inflows,
    (count(*) FILTER (flag_name = 'flag_early_repayment'))::TINYINT AS flag_early_repayment,
    (count(*) FILTER (flag_name = 'linked_bvn_flag'))::TINYINT AS linked_bvn_flag,
    (count(*) FILTER (flag_name = 'flag_txn_surge'))::TINYINT AS flag_txn_surge,
    (count(*) FILTER (flag_name = 'single_trans_flag'))::TINYINT AS single_trans_flag,
    (count(*) FILTER (flag_name = 'flag_early_50m_inflow'))::TINYINT AS flag_early_50m_inflow,
    (count(*) FILTER (flag_name = 'new_account_outflow_flag'))::TINYINT AS new_account_outflow_flag,
    (count(*) FILTER (flag_name = 'flag_rapid_turnover'))::TINYINT AS flag_rapid_turnover,
    (count(*) FILTER (flag_name = 'flag_duplicate_debit'))::TINYINT AS flag_duplicate_debit,
    (count(*) FILTER (flag_name = 'flag_third_party_repayment'))::TINYINT AS flag_third_party_repayment,
    (count(*) FILTER (flag_name = 'flag_structured_linked_outflow'))::TINYINT AS flag_structured_linked_outflow,
    (count(*) FILTER (flag_name = 'flag_suspicious_rapid_cashout'))::TINYINT AS flag_suspicious_rapid_cashout,
    (count(*) FILTER (flag_name = 'flag_high_student_withdrawal'))::TINYINT AS flag_high_student_withdrawal,
    (count(*) FILTER (flag_name = 'flag_shared_receiver'))::TINYINT AS flag_shared_receiver,
    (count(*) FILTER (flag_name = 'flag_loan_after_deposit'))::TINYINT AS flag_loan_after_deposit,
    (count(*) FILTER (flag_name = 'flag_structured_loan_withdrawal'))::TINYINT AS flag_structured_loan_withdrawal
FROM build_accounts LEFT JOIN account_flags USING (account_id)
GROUP BY ALL
