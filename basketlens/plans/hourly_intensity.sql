SELECT hour, views, carts, purchases,
       round_even(100.0::DOUBLE * views / NULLIF(sum(views) OVER (), 0) * 100, 0) / 100 AS pct_views,
       round_even(100.0::DOUBLE * carts / NULLIF(sum(carts) OVER (), 0) * 100, 0) / 100 AS pct_carts,
       round_even(100.0::DOUBLE * purchases / NULLIF(sum(purchases) OVER (), 0) * 100, 0) / 100 AS pct_purchases,
       round_even(100.0::DOUBLE * purchases / NULLIF(views, 0) * 100, 0) / 100 AS purchases_per_100_views
FROM (
  SELECT hour, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM prepared WHERE hour IS NOT NULL GROUP BY hour
) ORDER BY hour
