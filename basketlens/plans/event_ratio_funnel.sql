WITH c AS (
  SELECT 'all' AS scope, NULL::VARCHAR AS category_main, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM prepared
  UNION ALL
  SELECT 'category', category_main, count(*) FILTER (WHERE event_type = 'view'),
         count(*) FILTER (WHERE event_type = 'cart'), count(*) FILTER (WHERE event_type = 'purchase')
  FROM prepared WHERE category_main IS NOT NULL GROUP BY category_main
)
SELECT *, 100.0::DOUBLE * carts / NULLIF(views, 0) AS cart_ratio, 100.0::DOUBLE * purchases / NULLIF(views, 0) AS purchase_ratio FROM c
