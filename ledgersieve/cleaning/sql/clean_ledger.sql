SELECT entry_id, txn_id, account_id, ts, balance, channel, p.notes, wallet,
    if(entry_id IN (SELECT entry_id FROM reversal_pairs), 'reversed', 'successful') AS status,
    category, p.* EXCLUDE (entry_id, notes), ledger_type, c.amount,
    ts::DATE AS txn_date, hour(ts)::INT AS txn_hour
FROM distinct_entries JOIN categorize_entries c USING (entry_id) JOIN parse_narration p USING (entry_id)
