-- The divisor of all scores, in one row.
SELECT nullif(sum(weight), 0) AS total_weight FROM catalogue
