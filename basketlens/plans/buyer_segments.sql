SELECT user_id, CASE WHEN occasions >= 2 THEN 'repeat' ELSE 'one_time' END AS segment
FROM buyers WHERE occasions >= 1
