SELECT one_time, "repeat", one_time + "repeat" AS n_buyers, rev_one_time, rev_repeat, rev_total,
       100.0::DOUBLE * "repeat" / NULLIF(one_time + "repeat", 0) AS pct_repeat,
       100.0::DOUBLE * rev_repeat / NULLIF(rev_total, 0) AS pct_rev_repeat,
       rev_one_time / NULLIF(one_time, 0) AS ticket_one_time,
       rev_repeat / NULLIF("repeat", 0) AS ticket_repeat
FROM (
  SELECT count(*) FILTER (WHERE items = 1) AS one_time,
         count(*) FILTER (WHERE items >= 2) AS "repeat",
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE items = 1) AS DOUBLE), 0.0) AS rev_one_time,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE items >= 2) AS DOUBLE), 0.0) AS rev_repeat,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS rev_total
  FROM buyers
)
