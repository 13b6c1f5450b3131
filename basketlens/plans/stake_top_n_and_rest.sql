WITH ranked AS (SELECT *, row_number() OVER (ORDER BY revenue_at_stake DESC, category_main) AS r FROM stake),
g AS (
  SELECT CAST(CASE WHEN r <= 3 THEN r ELSE 4 END AS INTEGER) AS rank,
         CASE WHEN r <= 3 THEN category_main ELSE 'other' END AS label,
         count(*) AS n_categories, CAST(sum(carts) AS BIGINT) AS carts,
         CAST(sum(CAST(revenue_at_stake AS DECIMAL(20, 6))) AS DOUBLE) AS revenue_at_stake
  FROM ranked GROUP BY 1, 2
)
SELECT rank, label, n_categories, carts, revenue_at_stake,
       revenue_at_stake * 100.0 / sum(revenue_at_stake) OVER () AS share_pct
FROM g ORDER BY rank
