WITH rescored AS (
    SELECT gone.flag_name, r.risk_score AS old_score,
        (
            SELECT coalesce(sum(weight), 0) FROM account_flags f JOIN catalogue USING (flag_name)
            WHERE f.account_id = r.account_id AND f.flag_name != gone.flag_name
        ) / (SELECT nullif(sum(weight), 0) FROM catalogue c WHERE c.flag_name != gone.flag_name) * 100 AS new_score
    FROM catalogue gone LEFT JOIN account_risk r ON true
), levels AS (
    SELECT flag_name,
        len([bound FOR bound IN [5, 10, 30] IF old_score >= bound]) AS old_level,
        len([bound FOR bound IN [5, 10, 30] IF new_score >= bound]) AS new_level
    FROM rescored
)
SELECT flag_name,
    count(*) FILTER (new_level < old_level) AS accounts_down,
    count(*) FILTER (new_level > old_level) AS accounts_up,
    count(*) FILTER (new_level >= 2) AS review_accounts
FROM levels
GROUP BY flag_name
