SELECT count(*) AS n_units, count(*) FILTER (WHERE minutes < 0) AS n_neg,
       count(*) FILTER (WHERE minutes >= 0) AS n_valid,
       median(minutes) FILTER (WHERE minutes >= 0) AS median_minutes,
       avg(minutes) FILTER (WHERE minutes >= 0) AS mean_minutes,
       100.0::DOUBLE * count(*) FILTER (WHERE minutes >= 0 AND minutes < 5) / NULLIF(count(*) FILTER (WHERE minutes >= 0), 0) AS pct_below_5,
       100.0::DOUBLE * count(*) FILTER (WHERE minutes >= 0 AND minutes < 10) / NULLIF(count(*) FILTER (WHERE minutes >= 0), 0) AS pct_below_10,
       100.0::DOUBLE * count(*) FILTER (WHERE minutes >= 0 AND minutes < 30) / NULLIF(count(*) FILTER (WHERE minutes >= 0), 0) AS pct_below_30,
       100.0::DOUBLE * count(*) FILTER (WHERE minutes >= 0 AND minutes < 60) / NULLIF(count(*) FILTER (WHERE minutes >= 0), 0) AS pct_below_60
FROM dtimes
