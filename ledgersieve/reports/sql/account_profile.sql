SELECT account_id,
    count(*) FILTER (is_in) AS in_count,
    coalesce(sum(amount) FILTER (is_in), 0)::DECIMAL(28, 2) AS in_value,
    count(*) FILTER (is_out) AS out_count,
    coalesce(sum(amount) FILTER (is_out), 0)::DECIMAL(28, 2) AS out_value,
    count(DISTINCT receiver_account) FILTER (is_out) AS receiver_count,
    count(*) FILTER (is_out AND txn_hour < 5) AS night_count,
    median(amount::DOUBLE) FILTER (is_out) AS median_out,
    count(DISTINCT txn_date) AS active_days,
    count(*) FILTER (status = 'reversed') AS reversed_count
FROM build_accounts LEFT JOIN period_entries USING (account_id)
GROUP BY account_id
