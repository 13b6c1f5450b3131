SELECT (SELECT count(*) FROM abandoned) AS abandoned_units,
       coalesce((SELECT CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) FROM abandoned), 0.0) AS total_at_stake,
       t.category_main AS top_category, t.carts AS top_carts, t.revenue_at_stake AS top_at_stake
FROM (SELECT 1) LEFT JOIN (SELECT * FROM stake ORDER BY revenue_at_stake DESC, category_main LIMIT 1) t ON true
