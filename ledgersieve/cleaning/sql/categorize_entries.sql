SELECT entry_id,
    coalesce(
        loan_category,
        CASE WHEN signed_amount > 0 THEN as_credit WHEN signed_amount < 0 THEN as_debit END
    ) AS category,
    CASE WHEN signed_amount < 0 THEN 'debit' ELSE 'credit' END AS ledger_type,
    amount
FROM classified_entries JOIN tag_loans USING (entry_id) JOIN keyword_categories USING (entry_id)
WHERE kind = 'kept'
