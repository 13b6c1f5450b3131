SELECT (SELECT count(*) FROM shop_events) AS rows, 9 AS columns,
       (SELECT count(DISTINCT user_id) FROM shop_events) AS users,
       (SELECT count(DISTINCT user_session) FROM shop_events) AS sessions,
       (SELECT count(*) FROM shop_events WHERE event_type = 'purchase') AS purchase_events,
       (SELECT min(event_time) FROM parsed) AS first_time,
       (SELECT max(event_time) FROM parsed) AS last_time
