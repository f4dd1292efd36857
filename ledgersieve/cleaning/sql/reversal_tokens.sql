SELECT token, count(*) AS reversal_count FROM quoted_tokens GROUP BY token
