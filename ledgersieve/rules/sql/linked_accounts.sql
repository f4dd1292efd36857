SELECT account_id, bvn, count(*) OVER (PARTITION BY bvn) AS account_count
FROM build_accounts
WHERE bvn IS NOT NULL
QUALIFY account_count > 1
