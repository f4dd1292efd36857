-- Every kept entry with every reversal that marks it.
SELECT k.entry_id, a.entry_id AS reversal_id, 'adjustment' AS route
FROM classified_entries k JOIN classified_entries a
    ON a.account_id IS NOT DISTINCT FROM k.account_id
    AND a.ts IS NOT DISTINCT FROM k.ts
    AND a.amount IS NOT DISTINCT FROM k.amount
WHERE k.kind = 'kept' AND a.kind = 'adjustment'
UNION ALL
SELECT k.entry_id, q.entry_id, 'token'
FROM classified_entries k JOIN quoted_tokens q ON contains(k.notes, q.token)
WHERE k.kind = 'kept'
UNION ALL
SELECT k.entry_id, s.entry_id, 'id'
FROM classified_entries k JOIN system_reversals s ON s.reversed_txn_id = k.txn_id
WHERE k.kind = 'kept'
