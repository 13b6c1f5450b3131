SELECT category_main, brand, units, reached_cart, purchased,
       100.0::DOUBLE * reached_cart / units AS cart_rate,
       100.0::DOUBLE * purchased / units AS conv_rate,
       100.0::DOUBLE * purchased / NULLIF(reached_cart, 0) AS cart_to_purchase
FROM (
  SELECT category_main, brand, count(*) AS units,
         count(*) FILTER (WHERE carted OR bought) AS reached_cart, count(*) FILTER (WHERE bought) AS purchased
  FROM (
    SELECT category_main,
           coalesce(bool_or(event_type = 'cart'), false) AS carted,
           coalesce(bool_or(event_type = 'purchase'), false) AS bought,
           min({'late': event_time IS NULL, 't': event_time, 'v': brand}) FILTER (WHERE brand IS NOT NULL).v AS brand
    FROM prepared
    WHERE category_main IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_session, product_id, category_main
  ) WHERE brand IS NOT NULL GROUP BY category_main, brand
) WHERE units >= 500
ORDER BY category_main, conv_rate DESC, brand
