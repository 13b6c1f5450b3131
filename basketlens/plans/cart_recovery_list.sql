WITH open_carts AS (
  SELECT user_id, product_id, CAST(median(price) AS DECIMAL(20, 6)) AS price,
         min({'late': event_time IS NULL, 't': event_time, 'v': category_main}) FILTER (WHERE category_main IS NOT NULL).v AS category,
         max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart
  FROM prepared GROUP BY user_id, product_id
  HAVING count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
),
best_category AS (
  SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY sum(price) DESC, category) AS r
  FROM open_carts WHERE category IS NOT NULL GROUP BY user_id, category
),
best_hour AS (
  SELECT user_id, hour, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, hour) AS r
  FROM prepared WHERE hour IS NOT NULL GROUP BY user_id, hour
)
SELECT o.user_id,
       CASE WHEN any_value(b.occasions) >= 2 THEN 'repeat' WHEN any_value(b.occasions) = 1 THEN 'one_time' ELSE 'none' END AS segment,
       count(*) AS open_carts, CAST(sum(o.price) AS DOUBLE) AS value, any_value(c.category) AS category,
       max(o.last_cart) AS last_cart, any_value(h.hour) AS best_hour
FROM open_carts o
LEFT JOIN buyers b ON b.user_id = o.user_id
LEFT JOIN best_category c ON c.user_id = o.user_id AND c.r = 1
LEFT JOIN best_hour h ON h.user_id = o.user_id AND h.r = 1
GROUP BY o.user_id
