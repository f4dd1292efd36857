WITH texts AS (
    SELECT token AS term FROM reversal_tokens
    UNION
    SELECT unnest(['waived', 'café', '货款'])
)
SELECT 'text' AS term_type, term, entry_id, txn_id, account_id, ts, signed_amount, notes
FROM distinct_entries JOIN texts ON contains(notes, term)
UNION ALL
SELECT 'txn_id', txn_id::VARCHAR, entry_id, txn_id, account_id, ts, signed_amount, notes
FROM distinct_entries
WHERE txn_id IN (SELECT reversed_txn_id FROM system_reversals)
