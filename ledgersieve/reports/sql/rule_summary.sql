SELECT c.flag_name, weight, description, users_flagged, txn_count, txn_value
FROM catalogue c
LEFT JOIN (
    SELECT flag_name, count(account_id) AS users_flagged
    FROM flag_names LEFT JOIN account_flags USING (flag_name)
    GROUP BY flag_name
) USING (flag_name)
LEFT JOIN (
    SELECT flag_name, count(entry_id) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS txn_value
    FROM flag_names LEFT JOIN rule_hits USING (flag_name)
    WHERE flag_name NOT IN ('dormant_activity_flag', 'linked_bvn_flag')
    GROUP BY flag_name
) USING (flag_name)
