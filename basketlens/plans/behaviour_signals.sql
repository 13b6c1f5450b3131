WITH timed AS (SELECT * FROM prepared WHERE event_time IS NOT NULL),
starts AS (
  SELECT user_id, user_session, min(event_time) AS start, min(event_time) FILTER (WHERE event_type = 'purchase') AS bought_at
  FROM timed WHERE user_session IS NOT NULL GROUP BY user_id, user_session
),
looks AS (
  SELECT s.user_id, s.user_session, count(DISTINCT t.product_id) AS depth, count(DISTINCT t.brand) AS brands
  FROM starts s JOIN timed t ON t.user_id = s.user_id AND t.user_session = s.user_session
  WHERE t.event_type = 'view' AND (s.bought_at IS NULL OR t.event_time < s.bought_at)
  GROUP BY s.user_id, s.user_session
),
earlier AS (
  SELECT s.user_id, s.user_session, s.start, t.event_time AS before
  FROM starts s ASOF JOIN timed t ON t.user_id = s.user_id AND s.start > t.event_time
),
signals AS (
  SELECT s.bought_at IS NOT NULL AS bought, coalesce(l.depth, 0)::DOUBLE AS depth, coalesce(l.brands, 0)::DOUBLE AS brands,
         (epoch_us(e.start) - epoch_us(e.before)) / 3600000000.0 AS recency_hours
  FROM starts s
  LEFT JOIN looks l ON l.user_id = s.user_id AND l.user_session = s.user_session
  LEFT JOIN earlier e ON e.user_id = s.user_id AND e.user_session = s.user_session
)
SELECT signal, bought, count(*) AS sessions,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM (
  SELECT 'depth' AS signal, bought, depth AS v FROM signals
  UNION ALL SELECT 'brands', bought, brands FROM signals
  UNION ALL SELECT 'recency_hours', bought, recency_hours FROM signals WHERE recency_hours IS NOT NULL
) GROUP BY signal, bought
