-- The period's payments from one known account to another.
SELECT entry_id, account_id, ts, amount, receiver_account
FROM period_entries
WHERE is_out AND account_id != receiver_account
    AND account_id IN (SELECT account_id FROM build_accounts)
    AND receiver_account IN (SELECT account_id FROM build_accounts)
