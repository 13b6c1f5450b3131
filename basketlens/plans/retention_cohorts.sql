WITH firsts AS (
  SELECT user_id, user_session, t AS t1, CAST(date_trunc('week', t) AS DATE) AS cohort,
         (epoch_us((SELECT max(event_time) FROM prepared)) - epoch_us(t)) // 604800000000 AS observed
  FROM occasions WHERE rank = 1 AND t IS NOT NULL
),
periods AS (
  SELECT f.*, CAST(n AS INTEGER) AS period, t1 + n * INTERVAL 7 DAY AS p_from, t1 + (n + 1) * INTERVAL 7 DAY AS p_to
  FROM firsts f, range(0, 60) r(n) WHERE n < observed
)
SELECT cohort, period, count(*) AS buyers, count(*) FILTER (WHERE returned) AS returned,
       100.0::DOUBLE * count(*) FILTER (WHERE returned) / count(*) AS pct_returned,
       coalesce(CAST(sum(spent) AS DOUBLE), 0) AS revenue
FROM (
  SELECT cohort, period,
         EXISTS (SELECT 1 FROM occasions o WHERE o.user_id = p.user_id AND o.rank > 1 AND o.t >= p.p_from AND o.t < p.p_to) AS returned,
         (SELECT sum(CAST(price AS DECIMAL(20, 6))) FROM prepared e
          WHERE e.user_id = p.user_id AND e.event_type = 'purchase' AND e.event_time >= p.p_from AND e.event_time < p.p_to) AS spent
  FROM periods p
)
GROUP BY cohort, period
