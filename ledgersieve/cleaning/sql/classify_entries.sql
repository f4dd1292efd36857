SELECT entry_id, account_id, ts, kind FROM classified_entries
