SELECT n_units, reached_view, reached_cart, reached_purchase, view_only, cart_only, purchased,
       100.0::DOUBLE * reached_cart / NULLIF(n_units, 0) AS cart_rate,
       100.0::DOUBLE * reached_purchase / NULLIF(n_units, 0) AS conv_rate,
       100.0::DOUBLE * reached_purchase / NULLIF(reached_cart, 0) AS cart_to_purchase FROM funnel
