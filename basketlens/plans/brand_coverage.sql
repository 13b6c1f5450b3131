SELECT 'electronics' AS category, count(*) AS carted_units,
       count(*) FILTER (WHERE brand IS NULL) AS no_brand_units,
       100.0::DOUBLE * count(*) FILTER (WHERE brand IS NULL) / NULLIF(count(*), 0) AS pct_no_brand FROM carted
