WITH v AS (SELECT minutes FROM dtimes WHERE minutes >= 0),
b(ordinal, bucket, lo, hi) AS (VALUES (1, '0-5', 0, 5), (2, '5-10', 5, 10), (3, '10-30', 10, 30), (4, '30-60', 30, 60), (5, '60+', 60, NULL))
SELECT CAST(b.ordinal AS INTEGER) AS ordinal, b.bucket,
       (SELECT count(*) FROM v WHERE v.minutes >= b.lo AND (b.hi IS NULL OR v.minutes < b.hi)) AS units,
       round_even(100.0::DOUBLE * (SELECT count(*) FROM v WHERE v.minutes >= b.lo AND (b.hi IS NULL OR v.minutes < b.hi))
                  / NULLIF((SELECT count(*) FROM v), 0) * 10, 0) / 10 AS pct
FROM b ORDER BY ordinal
