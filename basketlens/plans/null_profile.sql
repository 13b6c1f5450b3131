WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE event_time IS NULL) AS event_time, count(*) FILTER (WHERE event_type IS NULL) AS event_type,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE category_id IS NULL) AS category_id,
         count(*) FILTER (WHERE category_code IS NULL) AS category_code, count(*) FILTER (WHERE brand IS NULL) AS brand,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE user_session IS NULL) AS user_session
  FROM parsed
),
l AS (UNPIVOT c ON event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
      INTO NAME column_name VALUE nulls)
SELECT column_name, nulls, round_even(100.0::DOUBLE * nulls / NULLIF(n, 0) * 100, 0) / 100 AS null_pct,
       100.0 - round_even(100.0::DOUBLE * nulls / NULLIF(n, 0) * 100, 0) / 100 AS completeness_pct,
       (100.0 - round_even(100.0::DOUBLE * nulls / NULLIF(n, 0) * 100, 0) / 100) < 90 AS low_completeness
FROM l
