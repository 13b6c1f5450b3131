WITH vals AS (SELECT minutes AS v FROM dtimes WHERE minutes >= 0 AND minutes <= 60),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0 AS w FROM vals HAVING count(*) > 0),
bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(30)),
placed AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(30, greatest(1, (SELECT max(bins.bin) FROM bins WHERE b.lo + (bins.bin - 1) * b.w <= vals.v))) END AS bin
  FROM vals, b
)
SELECT bins.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (bins.bin - 1) * b.w END AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo WHEN bins.bin = 30 THEN b.hi ELSE b.lo + bins.bin * b.w END AS upper,
       (SELECT count(*) FROM placed WHERE placed.bin = bins.bin) AS count
FROM bins, b
ORDER BY bins.bin
