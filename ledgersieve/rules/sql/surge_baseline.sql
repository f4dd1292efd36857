WITH span AS (
    SELECT min(ts) AS lo, max(ts) AS hi,
        greatest((epoch_us(hi) - epoch_us(lo)) // 86400000000, 1)::INT AS whole_days
    FROM period_entries
), days AS (
    SELECT account_id, count(*) AS day_count, sum(amount)::DOUBLE AS day_value
    FROM marked_transactions JOIN span ON ts >= hi - to_days(90 + whole_days) AND ts < lo
    WHERE is_out AND account_id IS NOT NULL
    GROUP BY account_id, txn_date
)
SELECT account_id, count(*) AS active_days,
    avg(day_count) AS mean_count,
    if(count(DISTINCT day_count) = 1, 0, stddev_samp(day_count)) AS std_count,
    quantile_cont(day_count, 0.99) AS p99_count,
    avg(day_value) AS mean_value,
    if(count(DISTINCT day_value) = 1, 0, stddev_samp(day_value)) AS std_value,
    quantile_cont(day_value, 0.99) AS p99_value
FROM days
GROUP BY account_id
