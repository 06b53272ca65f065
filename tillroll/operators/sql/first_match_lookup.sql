-- uses: active_products
SELECT p.*,
       (SELECT count(*) FROM sales_export s WHERE lower(s.product) = lower(p.product)) AS sold_lines
FROM active_products p
