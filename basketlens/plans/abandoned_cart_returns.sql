WITH left_carts AS (
  SELECT a.*, c.left_at, c.user_id
  FROM abandoned a JOIN (
    SELECT user_session, product_id, event_time AS left_at, user_id,
           row_number() OVER (PARTITION BY user_session, product_id ORDER BY event_time DESC, user_id) AS r
    FROM prepared WHERE event_type = 'cart' AND event_time IS NOT NULL
  ) c ON c.user_session = a.user_session AND c.product_id = a.product_id AND c.r = 1
  WHERE c.left_at <= (SELECT max(event_time) FROM prepared) - INTERVAL 7 DAY
),
followed AS (
  SELECT l.user_session, l.product_id, any_value(l.category_main) AS category_main,
         CAST(any_value(l.price) AS DECIMAL(20, 6)) AS price,
         (epoch_us(min(p.event_time)) - epoch_us(any_value(l.left_at))) / 3600000000.0 AS hours
  FROM left_carts l LEFT JOIN prepared p
    ON p.user_id = l.user_id AND p.product_id = l.product_id AND p.event_type = 'purchase'
   AND p.event_time > l.left_at AND p.event_time <= l.left_at + INTERVAL 7 DAY
  GROUP BY l.user_session, l.product_id
)
SELECT category_main, count(*) AS carts, CAST(sum(price) AS DOUBLE) AS value,
       count(*) FILTER (WHERE hours <= 24) AS returned_1d, count(hours) AS returned_7d,
       coalesce(CAST(sum(price) FILTER (WHERE hours IS NOT NULL) AS DOUBLE), 0) AS returned_value,
       100.0::DOUBLE * count(hours) / count(*) AS pct_returned, median(hours) AS median_hours
FROM followed GROUP BY category_main
