WITH p AS (SELECT * FROM prepared WHERE event_type = 'purchase' AND category_main IS NOT NULL AND hour IS NOT NULL),
top AS (SELECT category_main, count(*) AS n FROM p GROUP BY category_main ORDER BY n DESC, category_main LIMIT 5)
SELECT p.category_main, p.hour, count(*) AS purchases,
       round_even(100.0::DOUBLE * count(*) / any_value(top.n) * 100, 0) / 100 AS pct
FROM p JOIN top ON p.category_main = top.category_main GROUP BY p.category_main, p.hour
