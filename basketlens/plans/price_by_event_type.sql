SELECT event_type, count(*) AS events,
       round_even(avg(price) * 100, 0) / 100 AS mean_price,
       round_even(median(price) * 100, 0) / 100 AS median_price,
       round_even(stddev_samp(price) * 100, 0) / 100 AS std_price
FROM prepared WHERE event_type IS NOT NULL GROUP BY event_type
