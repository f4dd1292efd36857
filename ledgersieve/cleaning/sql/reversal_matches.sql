SELECT entry_id, account_id,
    bool_or(route = 'adjustment') AS by_adjustment,
    bool_or(route = 'token') AS by_token,
    bool_or(route = 'id') AS by_id
FROM reversal_pairs JOIN distinct_entries USING (entry_id)
GROUP BY ALL
