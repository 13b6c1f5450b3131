SELECT s.share, count(*) FILTER (WHERE p.cum_share <= s.share) + 1 AS k,
       100.0::DOUBLE * (count(*) FILTER (WHERE p.cum_share <= s.share) + 1) / any_value(p.n_products) AS pct_products
FROM (
SELECT product_id, revenue, rank, n_products, 100.0::DOUBLE * rank / n_products AS pct_products,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM (
  SELECT product_id, revenue,
         row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
         count(*) OVER () AS n_products,
         sum(CAST(revenue AS DECIMAL(20, 6))) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(CAST(revenue AS DECIMAL(20, 6))) OVER () AS total
  FROM (SELECT product_id, CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS revenue
FROM prepared WHERE event_type = 'purchase' GROUP BY product_id)
)) p, (VALUES (0.5::DOUBLE), (0.8::DOUBLE), (0.9::DOUBLE)) s(share)
GROUP BY s.share ORDER BY s.share
