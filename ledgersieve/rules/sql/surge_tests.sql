-- Every outflow with the outcome of each surge test on its day. Rounding settles exact ties.
WITH days AS (
    SELECT account_id, txn_date, count(*) AS day_count, sum(amount)::DECIMAL(28, 2) AS day_value
    FROM period_entries
    WHERE is_out
    GROUP BY ALL
    HAVING day_value > 10000
), compared AS (
    SELECT days.*, coalesce(COLUMNS('(mean|std|p99)_.*'), 0)
    FROM days LEFT JOIN surge_baseline USING (account_id)
)
SELECT entry_id, account_id, ts, amount, day_count, day_value,
    round(day_count - 10 * mean_count, 6) > 0 AND round(day_value - 10 * mean_value, 5) > 0 AS by_multiple,
    round((day_count - mean_count) / if(std_count = 0, 1, std_count), 10) >= 4
        AND round((day_value - mean_value) / if(std_value = 0, 1, std_value), 10) >= 4 AS by_zscore,
    round(day_count - p99_count, 6) >= 0 AND round(day_value - p99_value, 5) >= 0 AS by_percentile
FROM period_entries JOIN compared USING (account_id, txn_date)
WHERE category = 'Outflow'
