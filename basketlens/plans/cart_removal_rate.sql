SELECT category_main, count(*) AS carted_units, count(*) FILTER (WHERE r) AS removed_units,
       count(*) FILTER (WHERE r AND b) AS removed_then_bought,
       100.0::DOUBLE * count(*) FILTER (WHERE r) / count(*) AS removal_pct
FROM (SELECT user_session, product_id, category_main,
             coalesce(bool_or(event_type = 'cart'), false) AS c,
             coalesce(bool_or(event_type = 'remove_from_cart'), false) AS r,
             coalesce(bool_or(event_type = 'purchase'), false) AS b
      FROM prepared WHERE category_main IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
      GROUP BY user_session, product_id, category_main)
WHERE c GROUP BY category_main
