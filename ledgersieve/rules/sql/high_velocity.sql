WITH payments AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, entry_id) AS place
    FROM period_entries
    WHERE is_out AND amount >= 1000000
), bursts AS (
    SELECT a.account_id, min(a.place) AS first_place, min(a.ts) AS burst_start
    FROM payments a JOIN payments b ON b.account_id = a.account_id AND b.place = a.place + 5
    WHERE b.ts <= a.ts + INTERVAL 5 MINUTE
    GROUP BY a.account_id
)
SELECT entry_id, account_id, ts, amount, burst_start
FROM payments JOIN bursts USING (account_id)
WHERE place BETWEEN first_place AND first_place + 5
