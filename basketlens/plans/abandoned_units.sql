SELECT user_session, product_id, price, category_main FROM abandoned
