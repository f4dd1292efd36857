SELECT * FROM signups
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY last_modified DESC NULLS LAST, created_at DESC NULLS LAST, account_state DESC NULLS LAST,
        balance DESC NULLS LAST, account_name DESC NULLS LAST, account_officer DESC NULLS LAST
) = 1
