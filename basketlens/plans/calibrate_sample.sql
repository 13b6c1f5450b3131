WITH s AS (SELECT count(*) AS events, count(DISTINCT user_id) AS users FROM shop_events)
SELECT r.request_id, s.events, s.users, s.events::DOUBLE / NULLIF(s.users, 0) AS events_per_user,
       CAST(CASE WHEN s.users = 0 OR r.target_events <= 0 THEN 0
                 ELSE least(s.users, round_even(r.target_events / (s.events::DOUBLE / s.users), 0)) END AS BIGINT) AS n_users
FROM sampling_requests r, s WHERE r.method = 'users'
