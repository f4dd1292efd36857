-- The category that each entry's notes would give a credit and a debit.
SELECT entry_id,
    CASE
        WHEN contains(notes, 'LOANDIS') THEN 'Nano'
        WHEN contains(notes, 'PSCRDBP') THEN 'POS'
        ELSE 'Inflow'
    END AS as_credit,
    CASE
        WHEN contains(notes, 'Repayment') THEN 'Loan Repayment'
        WHEN contains(notes, 'ATPRCH') THEN 'Airtime'
        WHEN contains(notes, 'DTPRCH') THEN 'Data'
        WHEN contains(notes, 'CTVPRCH') THEN 'Cable TV'
        WHEN contains(notes, 'ETPRCH') THEN 'Electricity'
        ELSE 'Outflow'
    END AS as_debit
FROM distinct_entries
