SELECT * FROM product_map WHERE product IS NOT NULL
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY lower(product))
