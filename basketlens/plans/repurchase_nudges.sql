WITH last AS (
  SELECT user_id, t, category FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t DESC, rank DESC) AS r FROM occasions WHERE t IS NOT NULL
  ) WHERE r = 1
),
due AS (
  SELECT user_id, t, category FROM last, (SELECT max(event_time) AS now FROM prepared)
  WHERE category IS NOT NULL AND t BETWEEN now - INTERVAL 72 HOUR AND now - INTERVAL 24 HOUR
),
bought AS (SELECT DISTINCT user_id, product_id FROM prepared WHERE event_type = 'purchase'),
popular AS (
  SELECT category_main AS category, product_id, count(DISTINCT user_id) AS buyers
  FROM prepared WHERE event_type = 'purchase' AND category_main IS NOT NULL GROUP BY category_main, product_id
)
SELECT user_id, CAST(r AS INTEGER) AS rank, t AS last_purchase, category, product_id, buyers FROM (
  SELECT d.*, p.product_id, p.buyers,
         row_number() OVER (PARTITION BY d.user_id ORDER BY p.buyers DESC, p.product_id) AS r
  FROM due d JOIN popular p ON p.category = d.category
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = d.user_id AND b.product_id = p.product_id)
) WHERE r <= 3
