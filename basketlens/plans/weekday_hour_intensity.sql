SELECT CAST(CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4
            WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END AS INTEGER) AS day_index,
       day_of_week, hour, views, carts, purchases,
       round_even(100.0::DOUBLE * purchases / NULLIF(views, 0) * 100, 0) / 100 AS purchases_per_100_views
FROM (SELECT day_of_week, hour, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM prepared WHERE hour IS NOT NULL AND day_of_week IS NOT NULL GROUP BY day_of_week, hour)
ORDER BY day_index, hour
