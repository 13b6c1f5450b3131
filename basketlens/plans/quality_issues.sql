WITH a AS (SELECT CAST(sum(copies) AS BIGINT) AS n,
                  CAST(coalesce(sum(copies) FILTER (WHERE category_code IS NULL), 0) AS BIGINT) AS category_code_null,
                  CAST(coalesce(sum(copies) FILTER (WHERE brand IS NULL), 0) AS BIGINT) AS brand_null,
                  CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicate,
                  CAST(coalesce(sum(copies) FILTER (WHERE price = 0), 0) AS BIGINT) AS zero_price
           FROM row_groups)
SELECT issue, rows, 100.0::DOUBLE * rows / NULLIF(n, 0) AS pct FROM (
  UNPIVOT a ON category_code_null, brand_null, duplicate, zero_price INTO NAME issue VALUE rows)
