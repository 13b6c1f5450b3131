WITH t AS (SELECT event_type, price FROM prepared WHERE event_type IN ('view', 'cart', 'purchase')),
q AS (SELECT event_type, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM t GROUP BY event_type),
w AS (SELECT q.event_type, min(t.price) FILTER (WHERE t.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(t.price) FILTER (WHERE t.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM t JOIN q USING (event_type) GROUP BY q.event_type)
SELECT q.event_type, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM t WHERE t.event_type = q.event_type AND (t.price < w.whisker_low OR t.price > w.whisker_high)) AS outliers
FROM q JOIN w USING (event_type)
