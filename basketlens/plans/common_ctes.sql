parsed AS (
  SELECT
    CASE
      WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
        OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
        THEN try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')
             - (CASE WHEN substr(event_time, 20, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(event_time, 21, 2) AS INTEGER) * 60 + CAST(substr(event_time, 24, 2) AS INTEGER))
               * INTERVAL 1 MINUTE
    END AS event_time,
    event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM shop_events
),
deduped AS (
  SELECT DISTINCT * FROM parsed
),
prepared AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
    CAST(hour(event_time) AS INTEGER) AS hour,
    dayname(event_time) AS day_of_week,
    CAST(event_time AS DATE) AS date,
    CASE WHEN category_code IS NULL THEN NULL ELSE split_part(category_code, '.', 1) END AS category_main
  FROM deduped
  WHERE price > 0 AND NOT isnan(price)
),
unit_summary AS (
  SELECT
    user_session, product_id,
    coalesce(bool_or(event_type = 'view'), false) AS has_view,
    coalesce(bool_or(event_type = 'cart'), false) AS has_cart,
    coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase,
    median(price) AS price,
    min({'late': event_time IS NULL, 't': event_time, 'v': category_main})
      FILTER (WHERE category_main IS NOT NULL).v AS category_main,
    min(event_time) FILTER (WHERE event_type = 'view') AS first_view,
    min(event_time) FILTER (WHERE event_type = 'purchase') AS first_purchase
  FROM prepared
  WHERE user_session IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_session, product_id
),
abandoned AS (
  SELECT user_session, product_id, price, category_main
  FROM unit_summary WHERE has_cart AND NOT has_purchase
)
,
funnel AS (
  SELECT
    count(*) AS n_units,
    count(*) FILTER (WHERE has_view) AS reached_view,
    count(*) FILTER (WHERE has_cart OR has_purchase) AS reached_cart,
    count(*) FILTER (WHERE has_purchase) AS reached_purchase,
    count(*) FILTER (WHERE has_view AND NOT has_cart AND NOT has_purchase) AS view_only,
    count(*) FILTER (WHERE has_cart AND NOT has_purchase) AS cart_only,
    count(*) FILTER (WHERE has_purchase) AS purchased
  FROM unit_summary
),
cat_units AS (
  SELECT user_session, product_id, category_main,
         coalesce(bool_or(event_type = 'cart'), false) AS has_cart,
         coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase
  FROM prepared
  WHERE category_main IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_session, product_id, category_main
),
cat_funnel AS (
  SELECT category_main, units, reached_cart, purchased,
         100.0::DOUBLE * reached_cart / units AS cart_rate,
         100.0::DOUBLE * purchased / units AS conv_rate,
         100.0::DOUBLE * purchased / NULLIF(reached_cart, 0) AS cart_to_purchase
  FROM (
    SELECT category_main, count(*) AS units,
           count(*) FILTER (WHERE has_cart OR has_purchase) AS reached_cart,
           count(*) FILTER (WHERE has_purchase) AS purchased
    FROM cat_units GROUP BY category_main
  ) WHERE units >= 500
),
stake AS (
  SELECT category_main, count(*) AS carts,
         CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS revenue_at_stake
  FROM abandoned WHERE category_main IS NOT NULL GROUP BY category_main
),
brand_units AS (
  SELECT user_session, product_id,
         coalesce(bool_or(event_type = 'cart'), false) AS has_cart,
         coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase,
         min({'late': event_time IS NULL, 't': event_time, 'v': brand}) FILTER (WHERE brand IS NOT NULL).v AS brand,
         median(price) AS price
  FROM prepared
  WHERE category_main = 'electronics' AND user_session IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_session, product_id
),
carted AS (
  SELECT * FROM brand_units WHERE has_cart OR has_purchase
),
brand_mix AS (
  SELECT brand, carts, purchased, median_ticket, carts - purchased AS abandoned,
         round_even(100.0::DOUBLE * (carts - purchased) / carts * 10, 0) / 10 AS abandon_rate
  FROM (
    SELECT brand, count(*) AS carts, count(*) FILTER (WHERE has_purchase) AS purchased,
           median(price) AS median_ticket
    FROM carted WHERE brand IS NOT NULL GROUP BY brand
  ) WHERE carts >= 100
),
buyers AS (
  SELECT user_id, count(DISTINCT user_session) AS occasions, count(*) AS items,
         CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) AS revenue
  FROM prepared WHERE event_type = 'purchase' GROUP BY user_id
),
occ_first AS (
  SELECT user_id, user_session, min(event_time) AS t
  FROM prepared WHERE event_type = 'purchase' AND user_session IS NOT NULL
  GROUP BY user_id, user_session
),
occ_mode AS (
  SELECT user_id, user_session, category_main AS category FROM (
    SELECT user_id, user_session, category_main,
           row_number() OVER (PARTITION BY user_id, user_session ORDER BY count(*) DESC, category_main) AS r
    FROM prepared
    WHERE event_type = 'purchase' AND user_session IS NOT NULL AND category_main IS NOT NULL
    GROUP BY user_id, user_session, category_main
  ) WHERE r = 1
),
occasions AS (
  SELECT o.user_id, o.user_session, o.t, m.category,
         CAST(row_number() OVER (PARTITION BY o.user_id ORDER BY o.t NULLS LAST, o.user_session) AS INTEGER) AS rank
  FROM occ_first o LEFT JOIN occ_mode m ON o.user_id = m.user_id AND o.user_session = m.user_session
),
pairs AS (
  SELECT a.user_id, a.t AS t_1, a.category AS category_1, b.t AS t_2, b.category AS category_2,
         (epoch_us(b.t) - epoch_us(a.t)) / 86400000000.0 AS days
  FROM occasions a JOIN occasions b ON a.user_id = b.user_id AND a.rank = 1 AND b.rank = 2
),
dtimes AS (
  SELECT user_session, product_id, first_view, first_purchase,
         (epoch_us(first_purchase) - epoch_us(first_view)) / 60000000.0 AS minutes
  FROM (
    SELECT user_session, product_id,
           min(event_time) FILTER (WHERE event_type = 'view') AS first_view,
           min(event_time) FILTER (WHERE event_type = 'purchase') AS first_purchase
    FROM prepared
    WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_session, product_id
  ) WHERE first_view IS NOT NULL AND first_purchase IS NOT NULL
),
row_groups AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
         count(*) AS copies
  FROM parsed
  GROUP BY ALL
)
