WITH known AS (
    SELECT *
    FROM classified_entries
    JOIN unnest(['2025-11-01', '2025-12-01', '2026-01-01', 'infinity']::TIMESTAMP[]) AS cuts(cut)
        ON recorded_at < cut
), reversed AS (
    SELECT p.entry_id, cut
    FROM reversal_pairs p JOIN known r ON r.entry_id = p.reversal_id
    WHERE route != 'id'
    UNION
    SELECT k.entry_id, k.cut
    FROM known k JOIN named_transactions s ON s.reversed_txn_id = k.txn_id AND s.recorded_at < k.cut
    WHERE NOT EXISTS (
        SELECT 1 FROM known a
        WHERE a.kind = 'adjustment' AND a.cut = k.cut
            AND a.account_id IS NOT DISTINCT FROM s.account_id
            AND a.ts IS NOT DISTINCT FROM s.ts
            AND a.amount IS NOT DISTINCT FROM s.amount
    )
), judged AS (
    SELECT account_id, ts::DATE AS txn_date, k.cut, k.amount,
        category = 'Outflow' AND r.entry_id IS NULL AS is_out
    FROM known k
    JOIN categorize_entries c ON c.entry_id = k.entry_id
    LEFT JOIN reversed r ON r.entry_id = k.entry_id AND r.cut = k.cut
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), states AS (
    SELECT account_id, txn_date, cut, {
        'entry_count': count(*),
        'out_count': count(*) FILTER (is_out),
        'out_value': coalesce(sum(amount) FILTER (is_out), 0)::DECIMAL(28, 2)
    } AS state
    FROM judged
    GROUP BY account_id, txn_date, cut
), compared AS (
    SELECT *, state != lag(state) OVER (PARTITION BY account_id, txn_date ORDER BY cut) AS differs
    FROM states
)
SELECT account_id, txn_date, unnest(max_by(state, cut)),
    lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date) AS previous_date,
    count(*) FILTER (differs)::INT AS revisions
FROM compared
GROUP BY account_id, txn_date
