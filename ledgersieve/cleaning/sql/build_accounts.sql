SELECT account_id,
    if(count(DISTINCT s.created_at) = 1, any_value(s.created_at), NULL) AS created_at,
    if(count(DISTINCT i.tier) = 1, any_value(i.tier), NULL) AS tier,
    if(count(DISTINCT i.business_line) = 1, any_value(i.business_line), NULL) AS business_line,
    if(count(DISTINCT i.bvn) = 1, any_value(i.bvn), NULL) AS bvn,
    greatest(
        count(DISTINCT s.created_at), count(DISTINCT i.tier),
        count(DISTINCT i.business_line), count(DISTINCT i.bvn)
    ) > 1 AS conflict
FROM signups s LEFT JOIN account_info i USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id
