SELECT e.entry_id, e.account_id, e.ts, e.amount, kind,
    CASE
        WHEN kind = 'mention'
            OR kind = 'system' AND s.reversed_txn_id IS NULL
            OR kind = 'free_text' AND q.token IS NULL
            THEN 'no_reference'
        ELSE 'no_original'
    END AS reason
FROM classified_entries e
LEFT JOIN system_reversals s ON s.entry_id = e.entry_id
LEFT JOIN quoted_tokens q ON q.entry_id = e.entry_id
WHERE (kind IN ('adjustment', 'free_text', 'mention') OR s.entry_id IS NOT NULL)
    AND e.entry_id NOT IN (SELECT reversal_id FROM reversal_pairs)
