SELECT product_id, price, count(*) OVER () AS n_products, median(price) OVER () AS median_of_medians
FROM (SELECT product_id, median(price) AS price FROM shop_events
WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY product_id)
