SELECT hour, count(*) AS purchases,
       CAST(row_number() OVER (ORDER BY count(*) DESC, hour) AS INTEGER) AS rank
FROM prepared WHERE event_type = 'purchase' AND hour IS NOT NULL GROUP BY hour ORDER BY rank
