-- The token of each free-text reversal that quotes one.
SELECT * FROM (
    SELECT entry_id,
        CASE
            WHEN contains(notes, 'RVSL\') THEN regexp_extract(notes, '(?s)REP-(.*?)(\\\||REP-|$)', 1)
            WHEN regexp_matches(notes, 'RVSL ?-') THEN regexp_extract(notes, '(?s)ETRN_(.*?)(_|ETRN_|$)', 1)
            WHEN contains(notes, 'Reversal: ') THEN regexp_extract(notes, '(?s)Reversal: (.*?)(\n|Reversal: |$)', 1)
            ELSE regexp_extract(notes, '(?s)Reversal (.*?)(\t|Reversal |$)', 1)
        END AS token
    FROM classified_entries
    WHERE kind = 'free_text'
)
WHERE token != ''
