SELECT rows_before, duplicates, zero_prices, rows_after, rows_before - rows_after AS rows_lost,
       100.0::DOUBLE * (rows_before - rows_after) / NULLIF(rows_before, 0) AS pct_lost
FROM (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_before, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates,
             count(*) FILTER (WHERE price = 0) AS zero_prices,
             count(*) FILTER (WHERE price > 0 AND NOT isnan(price)) AS rows_after FROM row_groups)
