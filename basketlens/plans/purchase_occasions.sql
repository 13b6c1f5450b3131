SELECT user_id, user_session, t, category, rank FROM occasions
