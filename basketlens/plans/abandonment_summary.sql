SELECT reached_cart, purchased, reached_cart - purchased AS abandoned,
       100.0 - 100.0::DOUBLE * reached_purchase / NULLIF(reached_cart, 0) AS abandon_rate FROM funnel
