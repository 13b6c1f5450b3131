SELECT CAST(row_number() OVER (ORDER BY carts DESC, brand) AS INTEGER) AS rank, * FROM brand_mix
ORDER BY carts DESC, brand LIMIT 8
