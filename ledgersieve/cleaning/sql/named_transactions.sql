-- Every system reversal, cancelled or not, with the transaction that it names.
SELECT *,
    TRY_CAST(CASE
        WHEN contains(notes, 'RVSL_') THEN regexp_extract(notes, 'RVSL_[A-Z]+_([0-9]+)', 1)
        ELSE regexp_extract(notes, 'RVSLBP_[A-Z]+_([0-9]+)', 1)
    END AS BIGINT) AS reversed_txn_id
FROM classified_entries
WHERE kind = 'system'
