SELECT DISTINCT category_main FROM prepared WHERE category_main IS NOT NULL ORDER BY category_main
