SELECT category_main, round_even(avg(p) * 100, 0) / 100 AS mean_price, round_even(median(p) * 100, 0) / 100 AS median_price,
       count(*) AS n_products
FROM (SELECT category_main, product_id, median(price) AS p FROM prepared WHERE category_main IS NOT NULL GROUP BY ALL)
GROUP BY category_main
