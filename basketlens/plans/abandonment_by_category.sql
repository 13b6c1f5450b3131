SELECT *, reached_cart - purchased AS abandoned, 100.0 - cart_to_purchase AS abandon_rate
FROM cat_funnel ORDER BY abandon_rate DESC NULLS LAST, category_main
