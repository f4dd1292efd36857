WITH carriers AS (
    SELECT flag_name, coalesce(list(account_id) FILTER (account_id IS NOT NULL), []) AS accounts
    FROM flag_names LEFT JOIN account_flags USING (flag_name)
    GROUP BY flag_name
)
SELECT a.flag_name AS flag_a, b.flag_name AS flag_b,
    len(a.accounts) AS accounts_a,
    len(b.accounts) AS accounts_b,
    len(list_intersect(a.accounts, b.accounts)) AS accounts_both,
    accounts_both / nullif(len(list_distinct(a.accounts || b.accounts)), 0) AS jaccard
FROM carriers a JOIN carriers b ON a.flag_name < b.flag_name
