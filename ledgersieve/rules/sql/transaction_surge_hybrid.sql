SELECT entry_id, account_id, ts, amount, day_count, day_value FROM surge_tests WHERE by_multiple AND by_zscore
