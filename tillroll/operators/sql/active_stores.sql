SELECT * FROM store_map WHERE store IS NOT NULL
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY lower(store))
