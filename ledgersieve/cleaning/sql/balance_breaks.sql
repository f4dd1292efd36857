SELECT entry_id, account_id, ts,
    lag(entry_id) OVER booked AS previous_entry_id,
    balance,
    (lag(balance) OVER booked)::DECIMAL(27, 2) + signed_amount AS expected_balance,
    (balance - expected_balance)::DECIMAL(28, 2) AS difference
FROM distinct_entries
WHERE account_id IS NOT NULL AND ts IS NOT NULL
WINDOW booked AS (PARTITION BY account_id ORDER BY ts, entry_id)
QUALIFY difference != 0
