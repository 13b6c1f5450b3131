WITH 
segs AS (SELECT user_id, CASE WHEN occasions >= 2 THEN 'repeat' ELSE 'one_time' END AS segment FROM buyers WHERE occasions >= 1),
fev AS (
  SELECT f.filter_id, p.event_time, p.event_type, p.product_id, p.category_id, p.category_code, p.brand, p.price,
         p.user_id, p.user_session, p.hour, p.day_of_week, p.date, p.category_main
  FROM prepared p LEFT JOIN segs s ON p.user_id = s.user_id
  JOIN dashboard_filters f
    ON p.hour BETWEEN f.hour_from AND f.hour_to
   AND (len(f.categories) = 0 OR coalesce(list_contains(f.categories, p.category_main), false))
   AND (len(f.brands) = 0 OR coalesce(list_contains(f.brands, p.brand), false))
   AND (f.segment = 'all' OR s.segment = f.segment)
),
funits AS (
  SELECT filter_id, user_session, product_id,
         coalesce(bool_or(event_type = 'view'), false) AS has_view,
         coalesce(bool_or(event_type = 'cart'), false) AS has_cart,
         coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase,
         median(price) AS price,
         min({'late': event_time IS NULL, 't': event_time, 'v': category_main}) FILTER (WHERE category_main IS NOT NULL).v AS category_main
  FROM fev WHERE user_session IS NOT NULL AND product_id IS NOT NULL
  GROUP BY filter_id, user_session, product_id
),
fcat AS (
  SELECT filter_id, category_main, units, reached_cart, purchased,
         100.0::DOUBLE * reached_cart / units AS cart_rate, 100.0::DOUBLE * purchased / units AS conv_rate,
         100.0::DOUBLE * purchased / NULLIF(reached_cart, 0) AS cart_to_purchase
  FROM (
    SELECT filter_id, category_main, count(*) AS units, count(*) FILTER (WHERE c OR p) AS reached_cart,
           count(*) FILTER (WHERE p) AS purchased
    FROM (SELECT filter_id, user_session, product_id, category_main,
                 coalesce(bool_or(event_type = 'cart'), false) AS c, coalesce(bool_or(event_type = 'purchase'), false) AS p
          FROM fev WHERE category_main IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
          GROUP BY ALL)
    GROUP BY filter_id, category_main
  ) WHERE units >= 500
),
fbuyers AS (
  SELECT filter_id, user_id, count(DISTINCT user_session) AS occasions,
         CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS revenue
  FROM fev WHERE event_type = 'purchase' GROUP BY filter_id, user_id
),
focc AS (
  SELECT o.filter_id, o.user_id, o.user_session, o.t, m.category,
         row_number() OVER (PARTITION BY o.filter_id, o.user_id ORDER BY o.t NULLS LAST, o.user_session) AS rank
  FROM (SELECT filter_id, user_id, user_session, min(event_time) AS t FROM fev
        WHERE event_type = 'purchase' AND user_session IS NOT NULL GROUP BY ALL) o
  LEFT JOIN (
    SELECT filter_id, user_id, user_session, category_main AS category FROM (
      SELECT filter_id, user_id, user_session, category_main,
             row_number() OVER (PARTITION BY filter_id, user_id, user_session ORDER BY count(*) DESC, category_main) AS r
      FROM fev WHERE event_type = 'purchase' AND user_session IS NOT NULL AND category_main IS NOT NULL
      GROUP BY filter_id, user_id, user_session, category_main) WHERE r = 1
  ) m ON o.filter_id = m.filter_id AND o.user_id = m.user_id AND o.user_session = m.user_session
),
fpairs AS (
  SELECT a.filter_id, a.user_id, a.category AS category_1, b.category AS category_2,
         (epoch_us(b.t) - epoch_us(a.t)) / 86400000000.0 AS days
  FROM focc a JOIN focc b ON a.filter_id = b.filter_id AND a.user_id = b.user_id AND a.rank = 1 AND b.rank = 2
),
fdt AS (
  SELECT filter_id, (epoch_us(fp) - epoch_us(fv)) / 60000000.0 AS minutes FROM (
    SELECT filter_id, user_session, product_id,
           min(event_time) FILTER (WHERE event_type = 'view') AS fv,
           min(event_time) FILTER (WHERE event_type = 'purchase') AS fp
    FROM fev WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL) WHERE fv IS NOT NULL AND fp IS NOT NULL
)

SELECT f.filter_id, coalesce(m.n, 0) AS matched_events,
       CASE WHEN m.n IS NOT NULL THEN coalesce(st.total, 0.0) END AS stake_total,
       100.0 - 100.0::DOUBLE * fu.purchased / NULLIF(fu.reached_cart, 0) AS abandon_rate,
       100.0::DOUBLE * fu.purchased / NULLIF(fu.n_units, 0) AS conv_rate,
       100.0::DOUBLE * r.rep / NULLIF(r.one + r.rep, 0) AS pct_repeat,
       100.0::DOUBLE * r.rev_rep / NULLIF(r.rev_total, 0) AS pct_rev_repeat,
       d.med AS median_decision_minutes
FROM dashboard_filters f
LEFT JOIN (SELECT filter_id, count(*) AS n FROM fev GROUP BY filter_id) m ON f.filter_id = m.filter_id
LEFT JOIN (SELECT filter_id, CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS total FROM funits
           WHERE has_cart AND NOT has_purchase GROUP BY filter_id) st ON f.filter_id = st.filter_id
LEFT JOIN (SELECT filter_id, count(*) AS n_units, count(*) FILTER (WHERE has_cart OR has_purchase) AS reached_cart,
                  count(*) FILTER (WHERE has_purchase) AS purchased FROM funits GROUP BY filter_id) fu ON f.filter_id = fu.filter_id
LEFT JOIN (SELECT filter_id, count(*) FILTER (WHERE occasions = 1) AS one, count(*) FILTER (WHERE occasions >= 2) AS rep,
                  coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE occasions >= 2) AS DOUBLE), 0.0) AS rev_rep,
                  CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS rev_total
           FROM fbuyers GROUP BY filter_id) r ON f.filter_id = r.filter_id
LEFT JOIN (SELECT filter_id, median(minutes) AS med FROM fdt WHERE minutes >= 0 GROUP BY filter_id) d ON f.filter_id = d.filter_id
