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
          FROM pairs WHERE category_1 IS NOT NULL AND category_2 IS NOT NULL) AS cross_pct
