SELECT * FROM (
    SELECT
        unnest([
            if(balance < 0, 'negative_balance_flag', NULL),
            if(tier = 1 AND balance > 300000, 'tier1_balance_limit_flag', NULL),
            if(category = 'Outflow' AND txn_hour < 5, 'flag_odd_hour', NULL),
            if(category = 'Outflow' AND amount > txn_limit, 'single_trans_flag', NULL),
            if(category = 'Outflow' AND amount >= 50000 AND ts <= created_at + INTERVAL 24 HOUR, 'new_account_outflow_flag', NULL),
            if(is_repay AND coalesce(sender_bank, '') NOT ILIKE '%home bank%', 'flag_third_party_repayment', NULL),
            if(category = 'Outflow' AND amount >= 1000000 AND business_line = 'student', 'flag_high_student_withdrawal', NULL)
        ]) AS flag_name,
        entry_id, account_id, ts, amount
    FROM marked_transactions
    WHERE ts IS NOT NULL
)
WHERE flag_name IS NOT NULL
