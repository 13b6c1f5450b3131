SELECT 'event_type' AS column_name, 'raw' AS source, count(DISTINCT event_type) AS distinct_values FROM shop_events
UNION ALL SELECT 'brand', 'raw', count(DISTINCT brand) FROM shop_events
UNION ALL SELECT 'category_code', 'raw', count(DISTINCT category_code) FROM shop_events
UNION ALL SELECT 'hour', 'prepared', count(DISTINCT hour) FROM prepared
UNION ALL SELECT 'day_of_week', 'prepared', count(DISTINCT day_of_week) FROM prepared
UNION ALL SELECT 'date', 'prepared', count(DISTINCT date) FROM prepared
UNION ALL SELECT 'category_main', 'prepared', count(DISTINCT category_main) FROM prepared
