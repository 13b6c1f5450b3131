SELECT category_main,
       count(*) AS carts,
       CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS revenue_at_stake,
       CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) / count(*) AS avg_ticket
FROM abandoned
WHERE category_main IS NOT NULL
GROUP BY category_main
ORDER BY revenue_at_stake DESC, category_main
