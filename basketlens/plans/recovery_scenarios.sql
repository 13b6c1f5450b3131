SELECT r.rate, t.category_main, t.revenue_at_stake AS stake, r.rate * t.revenue_at_stake AS recovered
FROM (SELECT * FROM stake ORDER BY revenue_at_stake DESC, category_main LIMIT 1) t,
     (VALUES (0.05::DOUBLE), (0.10::DOUBLE), (0.20::DOUBLE)) r(rate)
