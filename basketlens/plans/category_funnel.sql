SELECT * FROM cat_funnel ORDER BY conv_rate DESC, category_main
