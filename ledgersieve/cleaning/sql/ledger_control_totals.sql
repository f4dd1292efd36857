SELECT ts::DATE AS txn_date,
    CASE
        WHEN kind != 'kept' THEN kind
        WHEN is_reversed THEN 'reversed'
        ELSE 'successful'
    END AS disposition,
    count(*) AS entry_count,
    (sum(copies) - count(*))::BIGINT AS repeated_rows,
    coalesce(sum(amount) FILTER (signed_amount < 0), 0)::DECIMAL(28, 2) AS debit_total,
    coalesce(sum(amount) FILTER (signed_amount > 0), 0)::DECIMAL(28, 2) AS credit_total
FROM classified_entries
JOIN (SELECT entry_id, count(*) AS copies FROM ledger GROUP BY entry_id) USING (entry_id)
LEFT JOIN (SELECT entry_id, true AS is_reversed FROM reversal_matches) USING (entry_id)
GROUP BY ALL
