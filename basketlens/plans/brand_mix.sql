SELECT * FROM brand_mix ORDER BY abandoned DESC, brand
