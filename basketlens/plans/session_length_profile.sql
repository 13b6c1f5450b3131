WITH lengths AS (
  SELECT user_session, count(*)::DOUBLE AS events, count(DISTINCT product_id)::DOUBLE AS products,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60000000.0 AS minutes
  FROM prepared WHERE user_session IS NOT NULL GROUP BY user_session
),
long AS (
  SELECT user_session, 'events' AS measure, events AS v FROM lengths
  UNION ALL SELECT user_session, 'products', products FROM lengths
  UNION ALL SELECT user_session, 'minutes', minutes FROM lengths WHERE minutes IS NOT NULL
),
stats AS (
  SELECT measure, count(*) AS sessions, avg(v) AS mean, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
         quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.99) AS p99, quantile_cont(v, 0.999) AS p999, max(v) AS max
  FROM long GROUP BY measure
)
SELECT s.*,
       (SELECT count(*) FROM long l WHERE l.measure = s.measure AND l.v > s.p999 + 1e-9) AS tail_sessions,
       (SELECT count(DISTINCT p.user_id) FROM long l JOIN prepared p USING (user_session)
        WHERE l.measure = s.measure AND l.v > s.p999 + 1e-9) AS tail_users
FROM stats s
