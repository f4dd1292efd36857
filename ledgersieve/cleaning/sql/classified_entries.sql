-- Every entry with its kind.
SELECT *,
    CASE
        WHEN regexp_matches(notes, '(?i)Fee\\|VAT\\|Small Balance|AMF \+|bank ch|BranchSweep|CHARGES ON CLIENT WITHDRAWAL')
            OR regexp_full_match(txn_type, '(?i)[\t-\r\x85\pZ]*branch changed[\t-\r\x85\pZ]*')
            OR regexp_full_match(channel, '(?i)[\t-\r\x85\pZ]*(stamp duties|pos transaction receivable)[\t-\r\x85\pZ]*')
            THEN 'noise'
        WHEN txn_type ILIKE '%adjustment%' THEN 'adjustment'
        WHEN regexp_matches(notes, '(?i)RVSL(BP)?_') THEN 'system'
        WHEN regexp_matches(notes, '(?i)RVSL(\\|-| -)|Revers') THEN 'free_text'
        WHEN notes ILIKE '%rvsl%' THEN 'mention'
        ELSE 'kept'
    END AS kind
FROM distinct_entries
