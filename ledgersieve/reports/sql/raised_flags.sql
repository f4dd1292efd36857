-- Every flag raised on any account.
SELECT account_id, flag_name FROM rule_hits WHERE account_id IS NOT NULL
UNION SELECT account_id, 'dormant_activity_flag' FROM dormant_reactivation
UNION SELECT account_id, 'linked_bvn_flag' FROM linked_accounts
