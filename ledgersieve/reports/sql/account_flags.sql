-- Every flag raised on a known account.
SELECT account_id, flag_name FROM raised_flags JOIN build_accounts USING (account_id)
