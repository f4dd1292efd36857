SELECT entry_id, plain AS notes,
    f[1] AS receiver_account, f[2] AS receiver_name, f[3] AS receiver_bank,
    f[4] AS sender_account, f[5] AS sender_name, f[6] AS sender_bank,
    f[11] AS note_datetime
FROM (
    SELECT entry_id, replace(notes, '\', '') AS plain,
        CASE WHEN len(string_split(plain, '|')) >= 14 THEN string_split(plain, '|') END AS f
    FROM classified_entries
    WHERE kind = 'kept'
)
