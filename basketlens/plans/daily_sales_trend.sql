WITH sales AS (
  SELECT date, user_id, CAST(price AS DECIMAL(20, 6)) AS price, min(date) OVER (PARTITION BY user_id) = date AS new
  FROM prepared WHERE event_type = 'purchase' AND date IS NOT NULL
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM sales
),
days AS (
  SELECT c.date, count(s.user_id) AS purchases, count(DISTINCT s.user_id) AS buyers,
         count(DISTINCT s.user_id) FILTER (WHERE s.new) AS new_buyers,
         coalesce(sum(s.price), 0)::DOUBLE AS revenue,
         coalesce(sum(s.price) FILTER (WHERE s.new), 0)::DOUBLE AS new_revenue
  FROM calendar c LEFT JOIN sales s ON s.date = c.date GROUP BY c.date
)
SELECT *, avg(revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d FROM days ORDER BY date
