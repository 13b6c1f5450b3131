SELECT count(*) FILTER (WHERE c) AS cart_sessions, count(*) FILTER (WHERE c AND NOT p) AS abandoned_sessions,
       100.0::DOUBLE * count(*) FILTER (WHERE c AND NOT p) / NULLIF(count(*) FILTER (WHERE c), 0) AS abandon_pct
FROM (SELECT user_session, coalesce(bool_or(event_type = 'cart'), false) AS c, coalesce(bool_or(event_type = 'purchase'), false) AS p
      FROM prepared WHERE user_session IS NOT NULL GROUP BY user_session)
