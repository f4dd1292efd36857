WITH alerts AS (
    SELECT h.*, if(bvn IS NULL, 'account', 'person') AS subject_type,
        coalesce(bvn, account_id) AS subject
    FROM rule_hits h LEFT JOIN build_accounts USING (account_id)
    WHERE account_id IS NOT NULL
), openings AS (
    SELECT DISTINCT subject_type, subject, ts AS first_ts
    FROM alerts a
    WHERE NOT EXISTS (
        SELECT 1 FROM alerts e
        WHERE e.subject_type = a.subject_type AND e.subject = a.subject
            AND e.ts < a.ts AND e.ts >= a.ts - INTERVAL 168 HOUR
    )
), filed AS (
    SELECT a.*, first_ts,
        row_number() OVER (PARTITION BY entry_id) = 1 AS counts_entry,
        row_number() OVER (PARTITION BY a.subject_type, a.subject, first_ts, flag_name) = 1
            AS counts_flag
    FROM alerts a ASOF JOIN openings o
        ON o.subject_type = a.subject_type AND o.subject = a.subject AND o.first_ts <= a.ts
), cases AS (
    SELECT min(entry_id) AS case_id, subject_type, subject, first_ts, max(ts) AS last_ts,
        count(*) AS alert_count, count(DISTINCT entry_id) AS entry_count,
        count(DISTINCT account_id) AS account_count,
        coalesce(sum(amount) FILTER (counts_entry), 0)::DECIMAL(28, 2) AS flagged_value,
        count(DISTINCT flag_name)::INT AS flag_count,
        coalesce(sum(weight) FILTER (counts_flag), 0) / any_value(total_weight) * 100 AS risk_score
    FROM filed LEFT JOIN catalogue USING (flag_name) JOIN catalogue_total ON true
    GROUP BY subject_type, subject, first_ts
)
SELECT *,
    CASE
        WHEN risk_score >= 30 THEN 'Critical'
        WHEN risk_score >= 10 THEN 'High'
        WHEN risk_score >= 5 THEN 'Medium'
        ELSE 'Low'
    END AS risk_level,
    row_number() OVER (ORDER BY round(risk_score, 9) DESC NULLS LAST, flagged_value DESC, case_id)
        AS queue_rank
FROM cases
