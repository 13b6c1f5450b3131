SELECT kind, stage, units, 100.0::DOUBLE * units / NULLIF(n_units, 0) AS pct FROM (
  SELECT 'cumulative' AS kind, 'all' AS stage, n_units AS units, n_units FROM funnel
  UNION ALL SELECT 'cumulative', 'reached_cart', reached_cart, n_units FROM funnel
  UNION ALL SELECT 'cumulative', 'purchased', purchased, n_units FROM funnel
  UNION ALL SELECT 'deepest', 'view_only', view_only, n_units FROM funnel
  UNION ALL SELECT 'deepest', 'cart_only', cart_only, n_units FROM funnel
  UNION ALL SELECT 'deepest', 'purchased', purchased, n_units FROM funnel
)
