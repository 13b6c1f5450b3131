SELECT brand, abandoned, median_ticket, abandoned * median_ticket AS value_at_stake
FROM brand_mix ORDER BY value_at_stake DESC, brand
