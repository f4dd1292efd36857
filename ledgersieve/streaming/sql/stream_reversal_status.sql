SELECT entry_id, account_id, ts, amount,
    count(DISTINCT reversal_id) AS reversal_count, min(reversal_id) AS first_reversal_id
FROM reversal_pairs JOIN distinct_entries USING (entry_id)
GROUP BY ALL
