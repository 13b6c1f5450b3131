WITH p AS (SELECT * FROM prepared WHERE event_type = 'purchase'),
total AS (SELECT CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS t FROM p),
c AS (SELECT category_main, CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS revenue FROM p
      WHERE category_main IS NOT NULL GROUP BY category_main),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category_main) AS INTEGER) AS rank, category_main, revenue,
             round_even(100.0::DOUBLE * revenue / NULLIF((SELECT t FROM total), 0) * 10, 0) / 10 AS share_pct FROM c)
SELECT rank, category_main, revenue, share_pct, sum(share_pct) FILTER (WHERE rank <= 3) OVER () AS top3_pct
FROM r WHERE rank <= 8 ORDER BY rank
