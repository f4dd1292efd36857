-- Every cleaned entry with all that rules read.
SELECT t.*, a.bvn, w.txn_limit,
    lower(regexp_replace(a.business_line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS business_line,
    coalesce(status = 'successful' AND category = 'Outflow', false) AS is_out,
    coalesce(status = 'successful' AND category = 'Inflow', false) AS is_in,
    coalesce(lower(category) IN ('salary loan', 'staff loan', 'business loans'), false) AS is_loan,
    coalesce(lower(category) = 'loan repayment', false) AS is_repay,
    EXISTS (SELECT 1 FROM own_accounts o WHERE o.account_id = t.receiver_account) AS to_own_account,
    EXISTS (SELECT 1 FROM own_accounts o WHERE o.account_id = t.sender_account) AS from_own_account
FROM load_transactions t
LEFT JOIN build_accounts a ON a.account_id = t.account_id
LEFT JOIN wallet_limits w ON w.wallet = t.wallet
