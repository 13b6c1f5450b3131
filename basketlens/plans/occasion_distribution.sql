SELECT occasions, count(*) AS buyers FROM buyers GROUP BY occasions ORDER BY occasions
