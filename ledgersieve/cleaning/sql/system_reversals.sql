SELECT entry_id, account_id, ts, amount, reversed_txn_id,
    CASE WHEN signed_amount < 0 THEN as_credit WHEN signed_amount > 0 THEN as_debit END AS category
FROM named_transactions s JOIN keyword_categories USING (entry_id)
WHERE NOT EXISTS (
    SELECT 1 FROM classified_entries a
    WHERE a.kind = 'adjustment'
        AND a.account_id IS NOT DISTINCT FROM s.account_id
        AND a.ts IS NOT DISTINCT FROM s.ts
        AND a.amount IS NOT DISTINCT FROM s.amount
)
