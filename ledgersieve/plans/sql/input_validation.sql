WITH loan_ids AS (
    SELECT txn_id, count(DISTINCT loan_category) AS categories FROM loans WHERE txn_id IS NOT NULL GROUP BY txn_id
), outcomes (check_name, fails) AS (
    SELECT 'entry_repeated', count(*) > 1 FROM ledger GROUP BY entry_id
    UNION ALL SELECT 'entry_incomplete', account_id IS NULL OR ts IS NULL OR signed_amount IS NULL FROM distinct_entries
    UNION ALL SELECT 'entry_late', recorded_at > ts + INTERVAL 24 HOUR FROM distinct_entries
    UNION ALL SELECT 'entry_unknown_account',
        account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM build_accounts) FROM distinct_entries
    UNION ALL SELECT 'entry_without_limit', txn_limit IS NULL FROM distinct_entries LEFT JOIN wallet_limits USING (wallet)
    UNION ALL SELECT 'entry_before_opening', ts < created_at FROM distinct_entries LEFT JOIN build_accounts USING (account_id)
    UNION ALL SELECT 'loan_conflict', categories > 1 FROM loan_ids
    UNION ALL SELECT 'loan_unbooked', NOT EXISTS (SELECT 1 FROM ledger l WHERE l.txn_id = i.txn_id) FROM loan_ids i
    UNION ALL SELECT 'account_conflict', conflict FROM build_accounts
    UNION ALL SELECT 'account_without_info',
        NOT EXISTS (SELECT 1 FROM account_info i WHERE i.account_id = a.account_id) FROM build_accounts a
    UNION ALL SELECT 'rule_unknown', flag_name NOT IN (SELECT flag_name FROM flag_names) FROM catalogue
    UNION ALL SELECT 'rule_without_weight', weight IS NULL FROM catalogue
)
SELECT check_name, count(*) AS checked, count(*) FILTER (fails) AS failed FROM outcomes GROUP BY check_name
