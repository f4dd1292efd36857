SELECT entry_id, e.txn_id,
    if(count(DISTINCT loan_category) = 1, any_value(loan_category), NULL) AS loan_category,
    count(DISTINCT loan_category) > 1 AS loan_conflict
FROM distinct_entries e LEFT JOIN loans l ON l.txn_id = e.txn_id
GROUP BY entry_id, e.txn_id
