SELECT * FROM shop_events
