-- uses: frequent_product_sets, held_products
WITH total AS (SELECT count(DISTINCT check_id) FROM held_products),
splits AS (SELECT *, unnest(products) AS suggestion FROM frequent_product_sets WHERE set_size > 1)
SELECT o.products AS ordered, suggestion, w.check_count,
       w.check_count / o.check_count AS confidence, confidence / s.support AS lift
FROM splits w
JOIN frequent_product_sets o ON o.products = [p FOR p IN w.products IF p <> suggestion]
JOIN frequent_product_sets s ON s.products = [suggestion]
WHERE 10 * w.check_count >= 3 * o.check_count
  AND w.check_count * (FROM total) > o.check_count * s.check_count
