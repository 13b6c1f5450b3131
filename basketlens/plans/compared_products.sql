WITH views AS (
  SELECT DISTINCT user_session, category_main, product_id
  FROM prepared WHERE event_type = 'view' AND user_session IS NOT NULL AND category_main IS NOT NULL
),
pairs AS (
  SELECT a.product_id, b.product_id AS alternative_id, count(DISTINCT a.user_session) AS sessions
  FROM views a JOIN views b ON a.user_session = b.user_session AND a.category_main = b.category_main
  WHERE a.product_id <> b.product_id GROUP BY a.product_id, b.product_id
)
SELECT product_id, CAST(r AS INTEGER) AS rank, alternative_id, sessions, 100.0::DOUBLE * sessions / own AS pct
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, alternative_id) AS r FROM pairs)
JOIN (SELECT product_id, count(DISTINCT user_session) AS own FROM views GROUP BY product_id) USING (product_id)
WHERE r <= 3
