SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INTEGER) AS rank, brand, count(*) AS events
FROM prepared WHERE brand IS NOT NULL GROUP BY brand ORDER BY events DESC, brand LIMIT 30
