WITH d(day_index, day_of_week) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                                          (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
c AS (SELECT day_of_week, count(*) AS n FROM prepared WHERE event_type = 'purchase' GROUP BY day_of_week)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week, c.n AS purchases, avg(c.n) OVER () AS mean_purchases
FROM d LEFT JOIN c ON c.day_of_week = d.day_of_week ORDER BY day_index
