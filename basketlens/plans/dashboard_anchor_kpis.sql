SELECT (SELECT abandon_rate FROM (SELECT reached_cart, purchased, reached_cart - purchased AS abandoned,
       100.0 - 100.0::DOUBLE * reached_purchase / NULLIF(reached_cart, 0) AS abandon_rate FROM funnel)) AS abandon_rate,
       (SELECT conv_rate FROM (SELECT n_units, reached_view, reached_cart, reached_purchase, view_only, cart_only, purchased,
       100.0::DOUBLE * reached_cart / NULLIF(n_units, 0) AS cart_rate,
       100.0::DOUBLE * reached_purchase / NULLIF(n_units, 0) AS conv_rate,
       100.0::DOUBLE * reached_purchase / NULLIF(reached_cart, 0) AS cart_to_purchase FROM funnel)) AS conv_rate,
       coalesce((SELECT revenue_at_stake FROM stake WHERE category_main = 'electronics'), 0.0) AS stake_focus,
       (SELECT total_at_stake FROM (
SELECT (SELECT count(*) FROM abandoned) AS abandoned_units,
       coalesce((SELECT CAST(sum(CAST(price AS DECIMAL(20, 6))) AS DOUBLE) FROM abandoned), 0.0) AS total_at_stake,
       t.category_main AS top_category, t.carts AS top_carts, t.revenue_at_stake AS top_at_stake
FROM (SELECT 1) LEFT JOIN (SELECT * FROM stake ORDER BY revenue_at_stake DESC, category_main LIMIT 1) t ON true)) AS stake_total,
       (SELECT pct_repeat FROM (
SELECT one_time, "repeat", one_time + "repeat" AS n_buyers, rev_one_time, rev_repeat, rev_total,
       100.0::DOUBLE * "repeat" / NULLIF(one_time + "repeat", 0) AS pct_repeat,
       100.0::DOUBLE * rev_repeat / NULLIF(rev_total, 0) AS pct_rev_repeat,
       rev_one_time / NULLIF(one_time, 0) AS ticket_one_time,
       rev_repeat / NULLIF("repeat", 0) AS ticket_repeat
FROM (
  SELECT count(*) FILTER (WHERE occasions = 1) AS one_time,
         count(*) FILTER (WHERE occasions >= 2) AS "repeat",
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE occasions = 1) AS DOUBLE), 0.0) AS rev_one_time,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE occasions >= 2) AS DOUBLE), 0.0) AS rev_repeat,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS rev_total
  FROM buyers
))) AS pct_repeat,
       (SELECT pct_rev_repeat FROM (
SELECT one_time, "repeat", one_time + "repeat" AS n_buyers, rev_one_time, rev_repeat, rev_total,
       100.0::DOUBLE * "repeat" / NULLIF(one_time + "repeat", 0) AS pct_repeat,
       100.0::DOUBLE * rev_repeat / NULLIF(rev_total, 0) AS pct_rev_repeat,
       rev_one_time / NULLIF(one_time, 0) AS ticket_one_time,
       rev_repeat / NULLIF("repeat", 0) AS ticket_repeat
FROM (
  SELECT count(*) FILTER (WHERE occasions = 1) AS one_time,
         count(*) FILTER (WHERE occasions >= 2) AS "repeat",
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE occasions = 1) AS DOUBLE), 0.0) AS rev_one_time,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE occasions >= 2) AS DOUBLE), 0.0) AS rev_repeat,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS rev_total
  FROM buyers
))) AS pct_rev_repeat,
       (SELECT median(minutes) FROM dtimes WHERE minutes >= 0) AS median_decision_minutes,
       (SELECT median(days) FROM pairs) AS median_repurchase_days,
       (SELECT same_pct FROM (
SELECT (SELECT count(*) FROM pairs) AS n_recurrent,
       (SELECT median(days) FROM pairs) AS median_days,
       (SELECT avg(days) FROM pairs) AS mean_days,
       (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE days <= 1) / NULLIF(count(days), 0) FROM pairs) AS pct_within_1d,
       (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE days <= 7) / NULLIF(count(days), 0) FROM pairs) AS pct_within_7d,
       (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE days <= 14) / NULLIF(count(days), 0) FROM pairs) AS pct_within_14d,
       (SELECT count(*) FROM pairs WHERE category_1 IS NOT NULL AND category_2 IS NOT NULL) AS n_cat_pairs,
       (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE category_1 = category_2) / NULLIF(count(*), 0)
          FROM pairs WHERE category_1 IS NOT NULL AND category_2 IS NOT NULL) AS same_pct,
       100.0 - (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE category_1 = category_2) / NULLIF(count(*), 0)
          FROM pairs WHERE category_1 IS NOT NULL AND category_2 IS NOT NULL) AS cross_pct)) AS same_category_pct
