SELECT category_main, cart_rate, conv_rate, cart_rate - conv_rate AS gap_points,
       median(conv_rate) OVER () AS median_conv_rate FROM cat_funnel
