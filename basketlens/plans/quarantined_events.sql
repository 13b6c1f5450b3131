SELECT r.event_time, r.event_type, r.product_id, r.category_id, r.category_code, r.brand, r.price, r.user_id, r.user_session,
       concat_ws(',',
         CASE WHEN p.event_time IS NULL THEN 'time' END,
         CASE WHEN r.event_type IS NULL OR r.event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart') THEN 'type' END,
         CASE WHEN r.price IS NULL OR isnan(r.price) OR r.price <= 0 THEN 'price' END,
         CASE WHEN r.user_session IS NULL THEN 'session' END) AS reasons
FROM (SELECT *, row_number() OVER () AS n FROM shop_events) r
JOIN (SELECT event_time, row_number() OVER () AS n FROM parsed) p USING (n)
WHERE reasons <> ''
