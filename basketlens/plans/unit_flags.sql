SELECT user_session, product_id, has_view, has_cart, has_purchase FROM unit_summary
